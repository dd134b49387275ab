WITH attempts AS (
    SELECT * FROM load_grade_fact JOIN term_order USING (ma_hoc_ky)
)
SELECT f.ma_sinh_vien, f.ma_hoc_phan, f.ma_hoc_ky AS failed_term, f.so_tin_chi, count(l.ma_hoc_ky) AS later_attempts
FROM attempts f
LEFT JOIN attempts l ON l.ma_sinh_vien = f.ma_sinh_vien AND l.ma_hoc_phan = f.ma_hoc_phan AND l.term_place > f.term_place
WHERE f.diem_tong_ket IS NOT NULL AND NOT f.dat_mon AND f.hoc_lai IS NOT TRUE
GROUP BY f.ma_sinh_vien, f.ma_hoc_phan, f.ma_hoc_ky, f.so_tin_chi, f.term_place
HAVING bool_or(l.dat_mon) IS NOT TRUE
QUALIFY row_number() OVER (PARTITION BY f.ma_sinh_vien, f.ma_hoc_phan ORDER BY f.term_place) = 1
