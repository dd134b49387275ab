-- The student and term of every record of both feeds.
SELECT 'conduct' AS source, file_name AS origin, line_no AS position, ma_sinh_vien, hoc_ky FROM conduct_records
UNION ALL
SELECT 'finance', payload_id::VARCHAR, position, ma_sinh_vien, hoc_ky FROM finance_records
