WITH results AS (
    SELECT 'students' AS suite, * FROM validate_students
    UNION ALL SELECT 'grades', * FROM validate_grades
    UNION ALL SELECT 'conduct', * FROM validate_conduct
    UNION ALL SELECT 'finance', * FROM validate_finance
), suites AS (
    SELECT suite, coalesce(max(checked), 0) AS row_count, count(rule) AS evaluated, count(*) FILTER (success) AS passed,
           count(*) FILTER (NOT success) AS failed, coalesce(list(rule ORDER BY rule) FILTER (NOT success), []) AS failed_rules
    FROM unnest(['students', 'grades', 'conduct', 'finance']) t(suite) LEFT JOIN results USING (suite)
    GROUP BY suite
)
SELECT *, CASE WHEN row_count = 0 THEN 'skipped' WHEN failed > 0 THEN 'failed' ELSE 'ok' END AS suite_status,
       CASE WHEN max(row_count) OVER () = 0 THEN 'no_data' WHEN max(failed) OVER () > 0 THEN 'failed' ELSE 'ok' END AS run_status
FROM suites
