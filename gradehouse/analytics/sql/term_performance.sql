SELECT
    ma_hoc_ky, nam_hoc, hoc_ky, ngay_bat_dau, count(DISTINCT ma_sinh_vien) AS tong_sinh_vien, count(*) AS tong_luot_hoc,
    round(avg(diem_tong_ket)::DECIMAL(28, 10), 2)::DECIMAL(4, 2) AS diem_trung_binh,
    round(avg(diem_he_4)::DECIMAL(28, 10), 2)::DECIMAL(3, 2) AS gpa_trung_binh,
    count(*) FILTER (dat_mon) AS tong_dat, count(*) FILTER (NOT dat_mon) AS tong_khong_dat,
    round((100 * count(*) FILTER (dat_mon) / count(*))::DECIMAL(28, 10), 2)::DECIMAL(5, 2) AS ty_le_dat_pct
FROM marked_grades JOIN hoc_ky_nam_hoc USING (ma_hoc_ky)
GROUP BY ALL
ORDER BY ngay_bat_dau NULLS LAST, ma_hoc_ky
