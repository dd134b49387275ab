SELECT
    CASE grouping(ma_khoa, ma_nganh, ma_hoc_ky) WHEN 0 THEN 'term' WHEN 1 THEN 'major' WHEN 3 THEN 'faculty' ELSE 'all' END
        AS level,
    ma_khoa, ma_nganh, ma_hoc_ky, count(*) AS attempts, count(DISTINCT ma_sinh_vien) AS students,
    coalesce(sum(so_tin_chi) FILTER (NOT dat_mon), 0)::BIGINT AS failed_credits,
    round(avg(diem_tong_ket)::DECIMAL(28, 10), 2)::DECIMAL(4, 2) AS mean_score,
    round((100 * count(*) FILTER (dat_mon) / count(*))::DECIMAL(28, 10), 2)::DECIMAL(5, 2) AS pass_pct
FROM marked_grades JOIN conform_students USING (ma_sinh_vien)
GROUP BY ROLLUP (ma_khoa, ma_nganh, ma_hoc_ky)
HAVING count(*) > 0
