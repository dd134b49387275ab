SELECT
    ma_hoc_phan, ten_mon, c.so_tin_chi, bat_buoc, ten_khoa,
    CASE WHEN bat_buoc THEN 'Bat buoc' ELSE 'Tu chon' END AS loai_hoc_phan,
    count(*) AS tong_luot_hoc, count(DISTINCT ma_sinh_vien) AS tong_sinh_vien,
    round(avg(diem_tong_ket)::DECIMAL(28, 10), 2)::DECIMAL(4, 2) AS diem_trung_binh,
    round(avg(diem_he_4)::DECIMAL(28, 10), 2)::DECIMAL(3, 2) AS gpa_trung_binh,
    count(*) FILTER (dat_mon) AS so_dat, count(*) FILTER (NOT dat_mon) AS so_khong_dat,
    round((100 * count(*) FILTER (dat_mon) / count(*))::DECIMAL(28, 10), 2)::DECIMAL(5, 2) AS ty_le_dat_pct
FROM marked_grades JOIN hoc_phan c USING (ma_hoc_phan) LEFT JOIN khoa USING (ma_khoa)
GROUP BY ALL
