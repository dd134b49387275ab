SELECT hoc_ky, count(*) FILTER (source = 'conduct') AS conduct_records, count(*) FILTER (source = 'finance') AS finance_records,
       conduct_records - finance_records AS difference, count(*) FILTER (source = 'conduct' AND turn > 1) AS conduct_repeats,
       count(*) FILTER (source = 'finance' AND turn > 1) AS finance_repeats
FROM (SELECT *, row_number() OVER (PARTITION BY source, hoc_ky, ma_sinh_vien) AS turn FROM feed_keys)
GROUP BY hoc_ky
