SELECT
    *,
    (failed = 0)::INTEGER AS status,
    [alert FOR alert IN [
        CASE WHEN extracted < 1000 THEN 'extract_too_low' END, CASE WHEN passed < 0.9 * evaluated THEN 'quality_degrading' END,
        CASE WHEN failed > 0 THEN 'quality_failed' END, CASE WHEN failed > 0 THEN 'run_failed' END
    ] IF alert IS NOT NULL] AS alerts,
    CASE WHEN failed > 0 THEN 'critical' WHEN len(alerts) > 0 THEN 'warning' END AS severity
FROM (
    SELECT run_id, max(checked) AS extracted, count(*) AS evaluated, count(*) FILTER (success) AS passed,
           count(*) FILTER (NOT success) AS failed
    FROM student_rule_counts WHERE run_id IS NOT NULL GROUP BY run_id
)
