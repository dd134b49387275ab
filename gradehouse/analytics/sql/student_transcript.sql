SELECT
    ma_sinh_vien, ma_hoc_phan, ma_hoc_ky, ho_ten, khoa_hoc, ten_khoa, ma_nganh, ten_nganh, ten_lop, trang_thai_hoc_tap,
    ten_mon, g.so_tin_chi, bat_buoc, CASE WHEN bat_buoc THEN 'Bat buoc' ELSE 'Tu chon' END AS loai_hoc_phan,
    trim(i.ho, (FROM white_space)) || ' ' || trim(i.ten, (FROM white_space)) AS ten_giang_vien, chuc_danh, nam_hoc, hoc_ky,
    diem_chuyen_can, diem_bai_tap, diem_giua_ky, diem_cuoi_ky, diem_tong_ket, diem_chu, diem_he_4, dat_mon, hoc_lai,
    diem_chat_luong
FROM load_grade_fact g
JOIN conform_students USING (ma_sinh_vien)
JOIN hoc_phan USING (ma_hoc_phan)
JOIN hoc_ky_nam_hoc USING (ma_hoc_ky)
LEFT JOIN giang_vien i USING (ma_giang_vien)
