SELECT ma_hoc_phan, attempts, totals[(attempts * 10 + 99) // 100] AS p10, totals[(attempts * 25 + 99) // 100] AS p25,
       totals[(attempts * 50 + 99) // 100] AS p50, totals[(attempts * 75 + 99) // 100] AS p75,
       totals[(attempts * 90 + 99) // 100] AS p90
FROM (SELECT ma_hoc_phan, count(*) AS attempts, list(diem_tong_ket ORDER BY diem_tong_ket) AS totals FROM marked_grades GROUP BY ALL)
