WITH conduct AS (
    SELECT ma_sinh_vien, round(round(avg(diem_rl)::DECIMAL(28, 10), 2), 1)::DECIMAL(14, 1) AS diem_rl_trung_binh,
           last(xep_loai_rl ORDER BY ma_hoc_ky) AS xep_loai_rl_gan_nhat
    FROM load_conduct_fact GROUP BY ALL
), debt AS (
    SELECT ma_sinh_vien, sum(con_no) AS owed, bool_or(duoc_mien_giam) AS waived FROM load_finance_fact GROUP BY ALL
)
SELECT
    ma_sinh_vien,
    CASE WHEN gpa_he_4 >= 3.6 THEN 'Xuất sắc' WHEN gpa_he_4 >= 3.2 THEN 'Giỏi' WHEN gpa_he_4 >= 2.5 THEN 'Khá'
         WHEN gpa_he_4 >= 2 THEN 'Trung bình' ELSE 'Yếu' END AS xep_loai_hoc_luc,
    gpa_he_4 < 2 AS canh_bao_hoc_vu,
    diem_rl_trung_binh,
    xep_loai_rl_gan_nhat,
    coalesce(owed, 0)::BIGINT AS tong_no_hoc_phi,
    tong_no_hoc_phi > 0 AS co_no_hoc_phi,
    coalesce(waived, false) AS duoc_mien_giam,
    CASE WHEN gpa_he_4 < 1 THEN 'Rất cao' WHEN gpa_he_4 < 1.5 OR gpa_he_4 < 2 AND co_no_hoc_phi THEN 'Cao'
         WHEN gpa_he_4 < 2 THEN 'Trung bình' ELSE 'Thấp' END AS muc_do_rui_ro
FROM student_gpa LEFT JOIN conduct USING (ma_sinh_vien) LEFT JOIN debt USING (ma_sinh_vien)
