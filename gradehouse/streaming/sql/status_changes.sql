WITH seen AS (
    SELECT DISTINCT ma_sinh_vien, run_id, trim(trang_thai_hoc_tap, (FROM white_space)) AS new_status FROM sinh_vien_runs
), paired AS (
    SELECT ma_sinh_vien, run_id, lag(new_status) OVER (PARTITION BY ma_sinh_vien ORDER BY run_id) AS old_status, new_status
    FROM seen WHERE lower(new_status) NOT IN ('', 'none', 'nan')
)
SELECT *, row_number() OVER (PARTITION BY ma_sinh_vien ORDER BY run_id)::INTEGER AS change_no
FROM paired WHERE old_status <> new_status
