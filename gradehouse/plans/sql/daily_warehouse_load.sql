SELECT table_name, gate, CASE WHEN gate = 'ok' THEN row_count ELSE 0 END AS row_count,
       CASE WHEN gate = 'ok' THEN control_total ELSE 0 END AS control_total
FROM (SELECT *, (SELECT max(run_status) FROM validate_landed_run) AS gate FROM warehouse_totals)
