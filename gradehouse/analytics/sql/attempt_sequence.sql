SELECT ma_sinh_vien, ma_hoc_phan, ma_hoc_ky, row_number() OVER in_time::INTEGER AS attempt_no, attempt_no > 1 AS is_retake,
       is_retake <> coalesce(hoc_lai, false) AS flag_disagrees, lag(diem_tong_ket) OVER in_time AS previous_total,
       (diem_tong_ket - previous_total)::DECIMAL(5, 2) AS gain
FROM load_grade_fact JOIN term_order USING (ma_hoc_ky)
WINDOW in_time AS (PARTITION BY ma_sinh_vien, ma_hoc_phan ORDER BY term_place)
