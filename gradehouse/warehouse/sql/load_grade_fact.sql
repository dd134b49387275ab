WITH weighted AS (
    SELECT *, ((diem_chuyen_can + diem_bai_tap + 2 * diem_giua_ky + 6 * diem_cuoi_ky) * 100)::BIGINT AS thousandths
    FROM diem_hoc_phan
), totalled AS (
    SELECT * REPLACE (
        coalesce(diem_tong_ket, (round_even(thousandths / 10, 0)::BIGINT * 0.01)::DECIMAL(4, 2)) AS diem_tong_ket)
    FROM weighted
), scale (lowest, highest, letter, points) AS (
    VALUES (9.5, 10, 'A+', 4.0), (8.5, 9.49, 'A', 3.7), (8, 8.49, 'B+', 3.5), (7, 7.99, 'B', 3.0), (6.5, 6.99, 'C+', 2.5),
           (5.5, 6.49, 'C', 2.0), (5, 5.49, 'D+', 1.5), (4, 4.99, 'D', 1.0), (-100, 3.99, 'F', 0), (10.01, 100, 'F', 0)
)
SELECT
    e.ma_sinh_vien, e.ma_hoc_phan, e.ma_hoc_ky, i.ma_giang_vien, diem_chuyen_can, diem_bai_tap, diem_giua_ky,
    diem_cuoi_ky, diem_tong_ket, letter AS diem_chu, points::DECIMAL(3, 2) AS diem_he_4,
    coalesce(diem_tong_ket >= 4, false) AS dat_mon, hoc_lai, c.so_tin_chi,
    nullif(points * c.so_tin_chi, 0)::DECIMAL(12, 2) AS diem_chat_luong
FROM totalled g
JOIN dang_ky_hoc_phan e USING (ma_dang_ky)
JOIN sinh_vien s ON s.ma_sinh_vien = e.ma_sinh_vien
JOIN hoc_phan c ON c.ma_hoc_phan = e.ma_hoc_phan
JOIN hoc_ky_nam_hoc t ON t.ma_hoc_ky = e.ma_hoc_ky
LEFT JOIN giang_vien i ON i.ma_giang_vien = e.ma_giang_vien
LEFT JOIN scale ON diem_tong_ket BETWEEN lowest AND highest
QUALIFY ma_diem = max(ma_diem) OVER (PARTITION BY e.ma_sinh_vien, e.ma_hoc_phan, e.ma_hoc_ky)
