-- The last conduct record for each student and term as written.
SELECT * FROM conduct_records
QUALIFY row_number() OVER (PARTITION BY ma_sinh_vien, hoc_ky ORDER BY file_name DESC, line_no DESC) = 1
