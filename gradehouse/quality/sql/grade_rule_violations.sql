WITH offences AS (
    SELECT ma_diem, ma_dang_ky, rule, bad_score, NULL AS bad_letter
    FROM diem_hoc_phan UNPIVOT (bad_score FOR rule IN (diem_chuyen_can, diem_bai_tap, diem_giua_ky, diem_cuoi_ky, diem_tong_ket))
    WHERE bad_score < 0 OR bad_score > 10
    UNION ALL
    SELECT ma_diem, ma_dang_ky, 'diem_chu', NULL, diem_chu FROM diem_hoc_phan
    WHERE diem_chu NOT IN ('A+', 'A', 'B+', 'B', 'C+', 'C', 'D+', 'D', 'F')
)
SELECT ma_diem, rule, bad_score, bad_letter, ma_sinh_vien, ma_hoc_phan, ma_hoc_ky, ma_giang_vien
FROM offences JOIN dang_ky_hoc_phan USING (ma_dang_ky)
