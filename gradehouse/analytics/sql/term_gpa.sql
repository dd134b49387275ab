SELECT ma_sinh_vien, ma_hoc_ky,
       round((sum(diem_he_4 * so_tin_chi) / sum(so_tin_chi))::DECIMAL(28, 10), 2)::DECIMAL(3, 2) AS gpa_hoc_ky,
       sum(so_tin_chi)::BIGINT AS tin_chi, count(*) AS so_mon, count(*) FILTER (dat_mon) AS so_mon_dat,
       count(*) FILTER (NOT dat_mon) AS so_mon_rot
FROM load_grade_fact
WHERE diem_he_4 IS NOT NULL AND so_tin_chi > 0
GROUP BY ALL
