-- The rows and the control total of each table after a full load.
WITH stored (table_name, measure) AS (
    SELECT 'dim_hoc_ky', 0 FROM hoc_ky_nam_hoc
    UNION ALL SELECT 'dim_giang_vien', 0 FROM giang_vien
    UNION ALL SELECT 'dim_hoc_phan', 0 FROM hoc_phan
    UNION ALL SELECT 'dim_sinh_vien', 0 FROM sinh_vien
    UNION ALL SELECT table_name, measure FROM fact_measures
    UNION ALL SELECT 'agg_student_summary', gpa_he_4 FROM student_gpa
)
SELECT t.table_name, count(s.table_name) AS row_count, coalesce(sum(measure), 0)::DECIMAL(24, 2) AS control_total
FROM unnest(['dim_hoc_ky', 'dim_giang_vien', 'dim_hoc_phan', 'dim_sinh_vien', 'fact_hoc_tap', 'fact_dang_ky', 'fact_ctsv',
             'fact_tai_chinh', 'agg_student_summary']) t(table_name)
LEFT JOIN stored s ON s.table_name = t.table_name
GROUP BY ALL
