-- The grade facts that have a total.
SELECT * FROM load_grade_fact WHERE diem_tong_ket IS NOT NULL
