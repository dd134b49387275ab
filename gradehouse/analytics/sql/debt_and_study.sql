WITH totals AS (
    SELECT ma_sinh_vien, sum(hoc_phi_phai_dong)::BIGINT AS tong_hoc_phi, sum(da_dong)::BIGINT AS tong_da_dong,
           sum(con_no)::BIGINT AS tong_con_no, count(*) FILTER (con_no > 0) AS so_ky_no,
           bool_or(duoc_mien_giam) AS duoc_mien_giam
    FROM load_finance_fact GROUP BY ALL
)
SELECT ma_sinh_vien, ho_ten, khoa_hoc, ten_nganh, gpa_he_4, xep_loai_hoc_luc, ty_le_dat, totals.* EXCLUDE (ma_sinh_vien),
       CASE WHEN tong_con_no = 0 THEN 'Đã đóng đủ' WHEN so_ky_no = 1 THEN 'Nợ nhẹ (1 HK)' ELSE 'Nợ nặng (≥2 HK)' END
           AS nhom_tai_chinh
FROM student_profiles LEFT JOIN totals USING (ma_sinh_vien)
