SELECT s.ma_sinh_vien, e.ma_hoc_phan, e.ma_hoc_ky, ma_dang_ky, i.ma_giang_vien,
       coalesce(trang_thai, 'Đã đăng ký') AS trang_thai, ngay_dang_ky, so_tin_chi
FROM (SELECT *, upper(trim(ma_sinh_vien, (FROM white_space))) AS student FROM dang_ky_hoc_phan) e
JOIN sinh_vien s ON s.ma_sinh_vien = e.student
JOIN hoc_phan c ON c.ma_hoc_phan = e.ma_hoc_phan
JOIN hoc_ky_nam_hoc t ON t.ma_hoc_ky = e.ma_hoc_ky
LEFT JOIN giang_vien i ON i.ma_giang_vien = e.ma_giang_vien
QUALIFY ma_dang_ky = min(ma_dang_ky) OVER (PARTITION BY e.student, e.ma_hoc_phan, e.ma_hoc_ky)
