SELECT * EXCLUDE (payload_id, position), payload_id
FROM finance_records
QUALIFY row_number() OVER (PARTITION BY ma_sinh_vien, hoc_ky ORDER BY payload_id DESC, position DESC) = 1
