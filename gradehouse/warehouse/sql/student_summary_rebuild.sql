SELECT ma_sinh_vien, gpa_he_4, gpa_he_10, xep_loai_hoc_luc, tong_tin_chi_dang_ky, tin_chi_dat, tin_chi_khong_dat,
       ty_le_dat, tong_mon_dang_ky, so_mon_dat, so_mon_khong_dat, so_mon_hoc_lai, diem_rl_trung_binh,
       xep_loai_rl_gan_nhat, tong_no_hoc_phi, co_no_hoc_phi, duoc_mien_giam, muc_do_rui_ro, canh_bao_hoc_vu,
       hoc_ky_gan_nhat, tc_rot_lan_dau, ty_le_tc_rot, xep_loai_bang_goc, xep_loai_bang_chinh_thuc, bi_ha_bac_bang
FROM student_gpa JOIN student_risk USING (ma_sinh_vien) JOIN degree_classes USING (ma_sinh_vien)
