SELECT trang_thai_hoc_tap, count(*) AS students, round(avg(gpa_he_4)::DECIMAL(28, 10), 2)::DECIMAL(3, 2) AS mean_gpa,
       min(gpa_he_4) AS min_gpa, max(gpa_he_4) AS max_gpa, count(*) FILTER (gpa_he_4 < 2) AS below_two
FROM registrar_gpa_summary JOIN sinh_vien USING (ma_sinh_vien)
WHERE trang_thai_hoc_tap IS NOT NULL
GROUP BY ALL
