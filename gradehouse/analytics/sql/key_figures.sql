-- The figures of the weekly report.
SELECT
    count(*) FILTER (active AND canh_bao_hoc_vu) AS sv_canh_bao,
    count(*) FILTER (active AND muc_do_rui_ro IN ('Cao', 'Rất cao')) AS sv_rui_ro_cao,
    count(*) FILTER (active AND gpa_he_4 >= 3.2 AND diem_rl_trung_binh >= 80 AND NOT co_no_hoc_phi) AS sv_hoc_bong,
    count(*) FILTER (bi_ha_bac_bang) AS sv_bi_ha_bang,
    (SELECT coalesce((2000 * count(*) FILTER (dat_mon) + count(*)) // nullif(2 * count(*), 0) * 0.1, 0)::DECIMAL(4, 1)
     FROM marked_grades) AS ty_le_dat,
    (SELECT coalesce(list(ten_mon ORDER BY place), []) FROM hardest_courses) AS top_mon_kho
FROM student_summary_rebuild
JOIN (SELECT ma_sinh_vien, trang_thai_hoc_tap = 'Đang học' AS active FROM sinh_vien) USING (ma_sinh_vien)
