WITH last_enrolled AS (
    SELECT ma_sinh_vien, arg_max(ma_hoc_ky, term_place) AS last_term, max(term_place) AS last_place
    FROM dang_ky_hoc_phan JOIN term_order USING (ma_hoc_ky) WHERE is_regular GROUP BY ALL
)
SELECT source, ma_sinh_vien, ma_hoc_ky, last_term, count(*) AS records
FROM feed_keys r
JOIN term_order t ON t.ma_hoc_ky = r.hoc_ky AND is_regular
JOIN sinh_vien USING (ma_sinh_vien)
LEFT JOIN last_enrolled USING (ma_sinh_vien)
WHERE trang_thai_hoc_tap = 'Thôi học' AND (last_term IS NULL OR term_place > last_place)
GROUP BY ALL
