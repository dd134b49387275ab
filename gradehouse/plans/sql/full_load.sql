SELECT table_name, ma_hoc_ky, count(ma_sinh_vien) AS row_count, count(DISTINCT ma_sinh_vien) AS students,
       coalesce(sum(measure), 0)::DECIMAL(24, 2) AS control_total
FROM (SELECT unnest(['fact_hoc_tap', 'fact_dang_ky', 'fact_ctsv', 'fact_tai_chinh']) AS table_name, ma_hoc_ky FROM hoc_ky_nam_hoc)
LEFT JOIN fact_measures USING (table_name, ma_hoc_ky)
GROUP BY ALL
