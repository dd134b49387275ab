WITH registered AS (
    SELECT * FROM sinh_vien JOIN student_gpa USING (ma_sinh_vien) WHERE tong_mon_dang_ky > 0
), oldest AS (
    SELECT ma_nganh, min(khoa_hoc) AS cohort FROM sinh_vien WHERE trang_thai_hoc_tap <> 'Tốt nghiệp' GROUP BY ALL
), programmes AS (
    SELECT ma_nganh, coalesce(max(tong_tin_chi_dang_ky) FILTER (trang_thai_hoc_tap = 'Tốt nghiệp'),
                              max(tong_tin_chi_dang_ky) FILTER (khoa_hoc = cohort), max(tong_tin_chi_dang_ky)) AS tong_tc_ct
    FROM registered LEFT JOIN oldest USING (ma_nganh) GROUP BY ma_nganh
), failures AS (
    SELECT ma_sinh_vien, sum(so_tin_chi) AS failed FROM load_grade_fact
    WHERE diem_tong_ket IS NOT NULL AND NOT dat_mon AND NOT hoc_lai GROUP BY ALL
), shares AS (
    SELECT *, coalesce(failed, 0)::BIGINT AS tc_rot_lan_dau, 100 * tc_rot_lan_dau / nullif(tong_tc_ct, 0) AS share,
           CASE WHEN gpa_he_4 < 3.2 THEN false ELSE share > 5 END AS lowered
    FROM sinh_vien JOIN student_gpa USING (ma_sinh_vien)
    LEFT JOIN failures USING (ma_sinh_vien) LEFT JOIN programmes USING (ma_nganh)
)
SELECT
    ma_sinh_vien, tc_rot_lan_dau, tong_tc_ct,
    coalesce(round(share::DECIMAL(28, 10), 2), 0)::DECIMAL(9, 2) AS ty_le_tc_rot,
    CASE WHEN gpa_he_4 >= 3.6 THEN 'Xuất sắc' WHEN gpa_he_4 >= 3.2 THEN 'Giỏi' WHEN gpa_he_4 >= 2.5 THEN 'Khá'
         WHEN gpa_he_4 >= 2 THEN 'Trung bình' END AS xep_loai_bang_goc,
    CASE WHEN lowered AND gpa_he_4 >= 3.6 THEN 'Giỏi' WHEN lowered THEN 'Khá' ELSE xep_loai_bang_goc END
        AS xep_loai_bang_chinh_thuc,
    lowered AS bi_ha_bac_bang
FROM shares
