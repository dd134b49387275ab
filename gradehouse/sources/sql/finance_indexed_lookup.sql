-- All records of the students on leave, and of the last two summer terms, under any spelling.
WITH keyed AS (
    SELECT 'student' AS kind, upper(trim(ma_sinh_vien, (FROM white_space))) AS request, * FROM finance_records
    UNION ALL SELECT 'term', replace(upper(trim(hoc_ky, (FROM white_space))), '_', '-'), * FROM finance_records
), requests AS (
    SELECT 'student' AS kind, upper(trim(lower(ma_sinh_vien), (FROM white_space))) AS request
    FROM sinh_vien WHERE trang_thai_hoc_tap = 'Bảo lưu'
    UNION SELECT 'term', unnest(['HK3-2024-25', 'HK3-2025-26'])
)
SELECT * FROM keyed JOIN requests USING (kind, request) WHERE request <> ''
