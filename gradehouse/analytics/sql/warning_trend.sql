WITH figures AS (
    SELECT
        ma_hoc_ky, ngay_bat_dau, count(*) AS tong_sv_co_diem, count(*) FILTER (gpa_hoc_ky < 2) AS sv_canh_bao_hk,
        count(*) FILTER (gpa_hoc_ky < 1.5) AS sv_nguy_hiem_hk, count(*) FILTER (gpa_hoc_ky < 1) AS sv_boc_thoi_hoc_hk,
        round(avg(gpa_hoc_ky)::DECIMAL(28, 10), 2)::DECIMAL(3, 2) AS gpa_trung_binh_hk,
        round((100 * count(*) FILTER (gpa_hoc_ky < 2) / count(*))::DECIMAL(28, 10), 1)::DECIMAL(4, 1) AS pct_canh_bao
    FROM term_gpa JOIN sinh_vien USING (ma_sinh_vien) JOIN term_order USING (ma_hoc_ky)
    WHERE is_regular AND trang_thai_hoc_tap IN ('Đang học', 'Bảo lưu', 'Thôi học', 'Tốt nghiệp')
    GROUP BY ALL
)
SELECT *, lag(sv_canh_bao_hk) OVER in_time AS sv_canh_bao_ky_truoc, lag(pct_canh_bao) OVER in_time AS pct_canh_bao_ky_truoc,
       sv_canh_bao_hk - sv_canh_bao_ky_truoc AS thay_doi_so_sv,
       coalesce(['Cải thiện', 'Không đổi', 'Xấu hơn'][sign(thay_doi_so_sv) + 2], 'N/A (kỳ đầu)') AS xu_huong
FROM figures
WINDOW in_time AS (ORDER BY ngay_bat_dau NULLS LAST, ma_hoc_ky)
