SELECT
    s.ma_sinh_vien, s.ho, s.ten,
    trim(s.ho, (FROM white_space)) || ' ' || trim(s.ten, (FROM white_space)) AS ho_ten,
    s.ngay_sinh, s.gioi_tinh, s.email, s.khoa_hoc, s.trang_thai_hoc_tap, s.ma_nganh, m.ten_nganh, m.ma_khoa,
    f.ten_khoa, s.ma_lop, c.ten_lop, c.ma_co_van,
    trim(a.ho, (FROM white_space)) || ' ' || trim(a.ten, (FROM white_space)) AS ten_co_van
FROM sinh_vien s
LEFT JOIN nganh m ON m.ma_nganh = s.ma_nganh
LEFT JOIN khoa f ON f.ma_khoa = m.ma_khoa
LEFT JOIN lop_hanh_chinh c ON c.ma_lop = s.ma_lop
LEFT JOIN giang_vien a ON a.ma_giang_vien = c.ma_co_van
