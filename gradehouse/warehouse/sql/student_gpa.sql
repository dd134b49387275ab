WITH best AS (
    SELECT ma_sinh_vien, ma_hoc_phan, so_tin_chi AS credits, max(diem_he_4) AS points, max(diem_tong_ket) AS total,
           bool_or(dat_mon) AS passed, bool_or(hoc_lai AND diem_tong_ket IS NOT NULL) AS retaken, max(ma_hoc_ky) AS term
    FROM load_grade_fact GROUP BY ALL
)
SELECT
    ma_sinh_vien,
    coalesce(round((sum(points * credits) / nullif(sum(credits) FILTER (total IS NOT NULL), 0))::DECIMAL(28, 10), 2), 0)
        ::DECIMAL(3, 2) AS gpa_he_4,
    coalesce(round((sum(total * credits) / nullif(sum(credits) FILTER (total IS NOT NULL), 0))::DECIMAL(28, 10), 2), 0)
        ::DECIMAL(4, 2) AS gpa_he_10,
    coalesce(sum(credits), 0)::BIGINT AS tong_tin_chi_dang_ky,
    coalesce(sum(credits) FILTER (passed), 0)::BIGINT AS tin_chi_dat,
    coalesce(sum(credits) FILTER (total IS NOT NULL AND NOT passed), 0)::BIGINT AS tin_chi_khong_dat,
    round((100 * tin_chi_dat / nullif(tin_chi_dat + tin_chi_khong_dat, 0))::DECIMAL(28, 10), 2)::DECIMAL(5, 2) AS ty_le_dat,
    count(ma_hoc_phan) AS tong_mon_dang_ky,
    count(*) FILTER (passed) AS so_mon_dat,
    count(total) FILTER (NOT passed) AS so_mon_khong_dat,
    count(*) FILTER (retaken) AS so_mon_hoc_lai,
    max(term) AS hoc_ky_gan_nhat
FROM sinh_vien LEFT JOIN best USING (ma_sinh_vien)
GROUP BY ma_sinh_vien
