SELECT
    s.ma_sinh_vien,
    t.ma_hoc_ky,
    trunc(score)::BIGINT AS diem_rl,
    coalesce(r.xep_loai_rl, CASE
        WHEN diem_rl BETWEEN 90 AND 100 THEN 'Xuất sắc' WHEN diem_rl BETWEEN 80 AND 89 THEN 'Tốt'
        WHEN diem_rl BETWEEN 65 AND 79 THEN 'Khá' WHEN diem_rl BETWEEN 50 AND 64 THEN 'Trung bình'
        WHEN diem_rl IS NOT NULL THEN 'Yếu' END) AS xep_loai_rl,
    CASE WHEN trim(r.loai_hoc_bong, characters) <> '' THEN r.loai_hoc_bong END AS loai_hoc_bong,
    coalesce(trunc(amount), 0)::BIGINT AS muc_tien_hb,
    CASE WHEN trim(hinh_thuc_ky_luat, characters) <> '' THEN hinh_thuc_ky_luat END AS hinh_thuc_kl,
    CASE WHEN trim(ly_do_ky_luat, characters) <> '' THEN ly_do_ky_luat END AS ly_do_kl,
    coalesce(trim(r.loai_hoc_bong, characters) <> '', false) AS co_hoc_bong,
    hinh_thuc_kl IS NOT NULL AS bi_ky_luat
FROM (SELECT *, (FROM white_space) AS characters FROM conduct_records) r
JOIN sinh_vien s ON s.ma_sinh_vien = upper(trim(r.ma_sinh_vien, characters))
JOIN hoc_ky_nam_hoc t ON t.ma_hoc_ky = trim(r.hoc_ky, characters)
QUALIFY row_number() OVER (PARTITION BY s.ma_sinh_vien, t.ma_hoc_ky ORDER BY file_name DESC, line_no DESC) = 1
