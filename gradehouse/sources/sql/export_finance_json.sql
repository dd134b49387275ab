SELECT export_name, count(*) AS records, count(*) AS declared_records, bool_or(ma_hoc_ky LIKE '%HK3%') AS includes_hk3,
       sum(con_no)::BIGINT AS con_no, count(ngay_dong_cuoi) AS dated_records
FROM (SELECT ma_hoc_ky AS export_name, * FROM load_finance_fact UNION ALL SELECT 'all', * FROM load_finance_fact)
GROUP BY export_name
