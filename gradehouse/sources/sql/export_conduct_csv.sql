WITH lines AS (
    SELECT hoc_ky AS export_name, * FROM conduct_records WHERE hoc_ky IN (SELECT ma_hoc_ky FROM hoc_ky_nam_hoc)
    UNION ALL
    SELECT 'all', * FROM conduct_records
)
SELECT
    export_name,
    count(*) AS records,
    count(DISTINCT ma_sinh_vien) AS students,
    sum(list_count(cells))::BIGINT AS filled_cells,
    coalesce(sum(list_sum([length(cell) FOR cell IN cells])), 0)::BIGINT AS cell_characters
FROM (
    SELECT *, [ma_sinh_vien, hoc_ky, diem_ren_luyen, xep_loai_rl, loai_hoc_bong, muc_tien_hb, hinh_thuc_ky_luat,
               ly_do_ky_luat] AS cells
    FROM lines
)
GROUP BY export_name
