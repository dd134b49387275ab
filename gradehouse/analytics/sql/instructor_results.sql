SELECT ma_giang_vien, ma_hoc_ky, count(*) AS attempts, count(DISTINCT ma_hoc_phan) AS courses,
       count(DISTINCT ma_sinh_vien) AS students,
       round(avg(diem_tong_ket)::DECIMAL(28, 10), 2)::DECIMAL(4, 2) AS mean_score,
       round((100 * count(*) FILTER (dat_mon) / count(*))::DECIMAL(28, 10), 2)::DECIMAL(5, 2) AS pass_pct,
       avg(course_mean) AS expected_score
FROM (SELECT *, avg(diem_tong_ket) OVER (PARTITION BY ma_hoc_phan, ma_hoc_ky) AS course_mean FROM marked_grades)
WHERE ma_giang_vien IS NOT NULL
GROUP BY ALL
