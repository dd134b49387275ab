SELECT
    g.ma_sinh_vien, g.ma_hoc_ky AS ky_canh_bao, trang_thai_hoc_tap, g.gpa_hoc_ky AS gpa_ky_canh_bao,
    g.tin_chi AS tc_ky_canh_bao, g.so_mon_rot AS mon_rot_ky_canh_bao, next_term AS ky_sau, n.gpa_hoc_ky AS gpa_ky_sau,
    (n.gpa_hoc_ky - g.gpa_hoc_ky)::DECIMAL(3, 2) AS delta_gpa,
    CASE
        WHEN next_term IS NULL THEN 'N/A (chưa có kỳ sau)'
        WHEN gpa_ky_sau IS NULL THEN CASE trang_thai_hoc_tap WHEN 'Thôi học' THEN 'Đã thôi học' WHEN 'Bảo lưu' THEN 'Bảo lưu'
            WHEN 'Tốt nghiệp' THEN 'Đã tốt nghiệp' ELSE 'Không có điểm kỳ sau' END
        WHEN gpa_ky_sau >= 2 THEN 'Thoát cảnh báo'
        ELSE ['Tệ đi', 'Không đổi', 'Có tiến bộ (vẫn CB)'][sign(delta_gpa) + 2]
    END AS ket_qua_ca_nhan
FROM term_gpa g
JOIN sinh_vien USING (ma_sinh_vien)
JOIN term_order USING (ma_hoc_ky)
LEFT JOIN term_gpa n ON n.ma_sinh_vien = g.ma_sinh_vien AND n.ma_hoc_ky = next_term
WHERE is_regular AND g.gpa_hoc_ky < 2
