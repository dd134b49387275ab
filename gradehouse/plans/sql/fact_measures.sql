-- Every row of the four facts, with the measure that its table's control total adds up.
SELECT 'fact_hoc_tap' AS table_name, ma_sinh_vien, ma_hoc_ky, diem_tong_ket::DECIMAL(24, 2) AS measure FROM load_grade_fact
UNION ALL SELECT 'fact_dang_ky', ma_sinh_vien, ma_hoc_ky, so_tin_chi FROM load_enrolment_fact
UNION ALL SELECT 'fact_ctsv', ma_sinh_vien, ma_hoc_ky, diem_rl FROM load_conduct_fact
UNION ALL SELECT 'fact_tai_chinh', ma_sinh_vien, ma_hoc_ky, con_no FROM load_finance_fact
