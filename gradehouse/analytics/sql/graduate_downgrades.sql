WITH graduates AS (
    SELECT ma_sinh_vien, ho_ten, ten_nganh, khoa_hoc, gpa_he_4, xep_loai_bang_goc, tc_rot_lan_dau,
           CASE ma_nganh WHEN 'CNTT' THEN 151 WHEN 'DTVT' THEN 153 WHEN 'KETOAN' THEN 130 END::BIGINT AS tong_tc_ct
    FROM conform_students JOIN student_gpa USING (ma_sinh_vien) JOIN degree_classes USING (ma_sinh_vien)
    WHERE trang_thai_hoc_tap = 'Tốt nghiệp' AND gpa_he_4 >= 2
)
SELECT *, round((100 * tc_rot_lan_dau / tong_tc_ct)::DECIMAL(28, 10), 1)::DECIMAL(8, 1) AS pct_tc_rot,
       CASE WHEN 4 * tc_rot_lan_dau > tong_tc_ct OR gpa_he_4 < 3.2 THEN 'Trung bình' WHEN gpa_he_4 < 3.6 THEN 'Khá'
            ELSE 'Giỏi' END AS xep_loai_bang_chinh_thuc
FROM graduates
WHERE 20 * tc_rot_lan_dau > tong_tc_ct
ORDER BY pct_tc_rot DESC, ma_sinh_vien
