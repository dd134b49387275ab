WITH best AS (
    SELECT ma_sinh_vien, ma_hoc_phan, so_tin_chi, max(diem_he_4) AS points, bool_or(dat_mon) AS passed
    FROM diem_hoc_phan JOIN dang_ky_hoc_phan USING (ma_dang_ky) JOIN hoc_phan USING (ma_hoc_phan)
    WHERE diem_he_4 IS NOT NULL GROUP BY ALL
), means AS (
    SELECT ma_sinh_vien, round((sum(points * so_tin_chi) / sum(so_tin_chi))::DECIMAL(28, 10), 2) AS mean,
           coalesce(sum(so_tin_chi) FILTER (passed), 0)::BIGINT AS tin_chi_tich_luy
    FROM best GROUP BY ma_sinh_vien HAVING sum(so_tin_chi) > 0
)
SELECT ma_sinh_vien, CASE ma_nganh WHEN 'DTVT' THEN 153 WHEN 'KETOAN' THEN 130 ELSE 151 END::BIGINT AS tong_tin_chi,
       tin_chi_tich_luy, CASE WHEN mean > 0 THEN mean ELSE 0.1 END::DECIMAL(3, 2) AS gpa_he_4,
       round(least(2.5 * gpa_he_4, 10), 2)::DECIMAL(4, 2) AS gpa_he_10, gpa_he_4 < 2 AS canh_bao_hoc_vu
FROM means JOIN sinh_vien USING (ma_sinh_vien)
