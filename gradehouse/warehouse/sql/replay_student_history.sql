WITH RECURSIVE states AS (
    SELECT
        ma_sinh_vien, run_id, email, [trang_thai_hoc_tap, ma_nganh, ma_lop, ma_khoa] AS written,
        [CASE WHEN lower(trim(v, characters)) NOT IN ('', 'none', 'nan') THEN trim(v, characters) END
         FOR v IN written] AS compared,
        row_number() OVER (PARTITION BY ma_sinh_vien ORDER BY run_id) AS step
    FROM (SELECT DISTINCT *, (FROM white_space) AS characters FROM sinh_vien_runs)
    LEFT JOIN nganh USING (ma_nganh)
), walk AS (
    SELECT ma_sinh_vien, step, email, {'number': 1, 'run': run_id, 'written': written, 'compared': compared} AS open
    FROM states WHERE step = 1
    UNION ALL
    SELECT s.ma_sinh_vien, s.step, s.email,
        CASE WHEN list_bool_or([s.compared[i] IS NOT NULL AND s.compared[i] IS DISTINCT FROM w.open.compared[i]
                                FOR i IN [1, 2, 3, 4]])
            THEN {'number': w.open.number + 1, 'run': s.run_id, 'written': s.written, 'compared': s.compared}
            ELSE w.open END
    FROM walk w JOIN states s ON s.ma_sinh_vien = w.ma_sinh_vien AND s.step = w.step + 1
)
SELECT ma_sinh_vien, open.number AS phien_ban, open.written[1] AS trang_thai_hoc_tap, open.written[2] AS ma_nganh,
       open.written[3] AS ma_lop, open.written[4] AS ma_khoa, email, open.run AS from_run,
       lead(open.run) OVER (PARTITION BY ma_sinh_vien ORDER BY step) AS to_run
FROM (SELECT * FROM walk QUALIFY step = max(step) OVER (PARTITION BY ma_sinh_vien, open.number))
