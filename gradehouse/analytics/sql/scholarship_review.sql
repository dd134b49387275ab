SELECT ma_sinh_vien, ho_ten, khoa_hoc, ten_nganh, ten_lop, gpa_he_4, xep_loai_hoc_luc, diem_rl_trung_binh,
       xep_loai_rl_gan_nhat, co_no_hoc_phi, duoc_mien_giam,
       CASE WHEN gpa_he_4 >= 3.6 THEN 'KKHT loai 1' ELSE 'KKHT loai 2' END AS loai_hoc_bong_de_xuat,
       coalesce(diem_rl_trung_binh >= 80, false) AND NOT co_no_hoc_phi
           AND ma_sinh_vien NOT IN (SELECT ma_sinh_vien FROM load_conduct_fact WHERE bi_ky_luat) AS du_dieu_kien
FROM student_profiles
WHERE gpa_he_4 >= 3.2
ORDER BY gpa_he_4 DESC, diem_rl_trung_binh DESC NULLS FIRST, ma_sinh_vien
