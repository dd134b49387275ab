WITH spellings (source, canonical, variants) AS (
    VALUES ('student', 'Đang học', ['dang hoc']), ('student', 'Bảo lưu', ['bao luu']),
           ('student', 'Thôi học', ['thoi hoc']), ('student', 'Tốt nghiệp', ['tot nghiep']),
           ('enrolment', 'Đã đăng ký', ['da dang ky', 'dang ky', 'registered']),
           ('enrolment', 'Đã rút', ['da rut', 'rut mon', 'withdrawn'])
), written AS (
    SELECT *, replace(lower(trim(nfc_normalize(meant), (FROM white_space))), '_', ' ') AS folded
    FROM (
        SELECT 'student' AS source, trang_thai_hoc_tap AS raw_value, raw_value AS meant, count(*) AS row_count
        FROM sinh_vien GROUP BY ALL
        UNION ALL
        SELECT 'enrolment', trang_thai, coalesce(trang_thai, 'Đã đăng ký'), count(*) FROM dang_ky_hoc_phan GROUP BY ALL
    )
)
SELECT w.source, raw_value, canonical, row_count
FROM written w
LEFT JOIN spellings s ON s.source = w.source AND (folded = lower(canonical) OR list_contains(variants, folded))
