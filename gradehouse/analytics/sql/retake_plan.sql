WITH RECURSIVE terms AS (
    SELECT ma_sinh_vien, 0 AS plan_term, '' AS term_kind,
           list([ma_hoc_phan, failed_term] ORDER BY term_place, ma_hoc_phan) AS queue, []::VARCHAR[][] AS taken
    FROM outstanding_failed_courses JOIN sinh_vien USING (ma_sinh_vien) JOIN term_order ON ma_hoc_ky = failed_term
    WHERE trang_thai_hoc_tap = 'Đang học'
    GROUP BY ma_sinh_vien
    UNION ALL
    SELECT ma_sinh_vien, plan_term + 1, kind, waiting,
           CASE WHEN kind = 'HK3' THEN waiting[:3] ELSE [c FOR c IN waiting[:2] IF starts_with(c[2], kind)] END
    FROM (
        SELECT *, ['HK2', 'HK3', 'HK1'][plan_term % 3 + 1] AS kind, [c FOR c IN queue IF NOT list_contains(taken, c)] AS waiting
        FROM terms
    )
    WHERE len(waiting) > 0
)
SELECT ma_sinh_vien, unnest(taken)[1] AS ma_hoc_phan, plan_term, term_kind FROM terms
