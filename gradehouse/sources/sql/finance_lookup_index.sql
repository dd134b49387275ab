SELECT
    student AS ma_sinh_vien,
    count(*) AS records,
    coalesce(list(DISTINCT term ORDER BY term) FILTER (term <> ''), []) AS terms,
    list(DISTINCT payload_id ORDER BY payload_id) AS payload_ids
FROM (
    SELECT payload_id, upper(trim(ma_sinh_vien, (FROM white_space))) AS student,
           replace(upper(trim(hoc_ky, (FROM white_space))), '_', '-') AS term
    FROM finance_records
)
WHERE student <> ''
GROUP BY student
