WITH placed AS (
    SELECT g.*, s.ma_nganh AS today, CASE WHEN v.phien_ban IS NULL THEN s.ma_nganh ELSE v.ma_nganh END AS major
    FROM marked_grades g
    JOIN sinh_vien s USING (ma_sinh_vien)
    JOIN hoc_ky_nam_hoc t USING (ma_hoc_ky)
    LEFT JOIN replay_student_history v
        ON v.ma_sinh_vien = g.ma_sinh_vien AND (v.phien_ban = 1 OR v.from_run < t.ngay_ket_thuc::VARCHAR)
    QUALIFY row_number() OVER (PARTITION BY g.ma_sinh_vien, ma_hoc_phan, g.ma_hoc_ky ORDER BY v.phien_ban DESC) = 1
)
SELECT ma_hoc_ky, major AS ma_nganh, count(*) AS attempts, count(DISTINCT ma_sinh_vien) AS students,
       count(*) FILTER (dat_mon) AS passes,
       count(DISTINCT ma_sinh_vien) FILTER (major IS DISTINCT FROM today) AS moved_since
FROM placed GROUP BY ALL
