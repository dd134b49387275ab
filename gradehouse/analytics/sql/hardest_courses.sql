SELECT row_number() OVER (ORDER BY ty_le_rot DESC, ten_mon)::INTEGER AS place, *
FROM (
    SELECT ten_mon, count(*) AS attempts,
           round((100 * count(*) FILTER (NOT dat_mon) / count(*))::DECIMAL(28, 10), 1)::DECIMAL(4, 1) AS ty_le_rot
    FROM marked_grades JOIN hoc_phan USING (ma_hoc_phan) GROUP BY ten_mon HAVING count(*) >= 20
)
QUALIFY place <= 5
