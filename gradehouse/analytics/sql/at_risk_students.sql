SELECT ma_sinh_vien, ho_ten, ten_khoa, ten_nganh, ten_lop, khoa_hoc, trang_thai_hoc_tap, ten_co_van, gpa_he_4, gpa_he_10,
       xep_loai_hoc_luc, muc_do_rui_ro, so_mon_khong_dat, so_mon_hoc_lai, ty_le_dat, canh_bao_hoc_vu
FROM student_profiles
WHERE gpa_he_4 < 2
ORDER BY gpa_he_4, ma_sinh_vien
