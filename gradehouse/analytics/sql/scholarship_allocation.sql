WITH candidates AS (
    SELECT ma_sinh_vien, ma_hoc_ky, ma_nganh, khoa_hoc, gpa_in_term, diem_rl,
           greatest(count(*) OVER (PARTITION BY ma_hoc_ky, ma_nganh, khoa_hoc) // 10, 1) AS quota,
           CASE WHEN bi_ky_luat THEN NULL WHEN diem_rl >= 90 AND gpa_in_term >= 3.6 THEN 1
                WHEN diem_rl >= 80 AND gpa_in_term >= 3.2 THEN 2 WHEN diem_rl >= 65 AND gpa_in_term >= 2.5 THEN 3 END AS tier
    FROM load_conduct_fact JOIN running_gpa_standing USING (ma_sinh_vien, ma_hoc_ky) JOIN sinh_vien USING (ma_sinh_vien)
)
SELECT
    * EXCLUDE (tier),
    row_number() OVER (PARTITION BY ma_hoc_ky, ma_nganh, khoa_hoc ORDER BY gpa_in_term DESC, diem_rl DESC, ma_sinh_vien)
        AS place,
    ['KKHT Loại Xuất sắc', 'KKHT Loại Giỏi', 'KKHT Loại Khá'][tier] AS loai_hoc_bong,
    [8000000, 3600000, 1200000][tier]::BIGINT AS muc_tien
FROM candidates
WHERE tier IS NOT NULL
QUALIFY place <= quota
