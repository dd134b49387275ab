SELECT ma_sinh_vien, ho_ten, khoa_hoc, ten_nganh, ten_lop, ten_co_van, gpa_he_4, so_mon_khong_dat, diem_rl_trung_binh,
       xep_loai_rl_gan_nhat, tong_no_hoc_phi, muc_do_rui_ro, gpa_he_4 < 2 AS hoc_tap_yeu,
       coalesce(diem_rl_trung_binh < 50, false) AS rl_yeu, tong_no_hoc_phi > 0 AS no_hoc_phi,
       hoc_tap_yeu::INTEGER + rl_yeu::INTEGER + no_hoc_phi::INTEGER AS diem_rui_ro
FROM student_profiles
WHERE muc_do_rui_ro IN ('Cao', 'Trung bình')
ORDER BY diem_rui_ro DESC, gpa_he_4, ma_sinh_vien
