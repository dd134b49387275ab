WITH landed (run_id, dataset, row_count) AS (
    SELECT run_id, 'sinh_vien', count(DISTINCT ma_sinh_vien) FROM sinh_vien_runs WHERE run_id <> '2026-03-16_02-00' GROUP BY run_id
    UNION ALL SELECT '2026-03-16_02-00', * FROM registrar_row_counts
    UNION ALL SELECT '2026-03-16_02-00', 'ctsv', count(*) FROM landed_conduct
    UNION ALL SELECT '2026-03-16_02-00', 'tai_chinh', count(*) FROM read_finance_json
)
SELECT *, run_id = max(run_id) OVER () AS is_latest FROM landed WHERE row_count > 0
