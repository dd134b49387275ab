WITH RECURSIVE attempts AS (
    SELECT ma_sinh_vien, ma_hoc_phan, diem_tong_ket::DOUBLE AS total FROM load_grade_fact WHERE diem_tong_ket BETWEEN 0 AND 10
), levels AS (
    SELECT 0 AS iteration, ma_hoc_phan, count(*) AS attempts, avg(total) AS raw_mean, avg(total) AS adjusted_mean
    FROM attempts GROUP BY ma_hoc_phan
    UNION ALL
    SELECT iteration + 1, ma_hoc_phan, count(*), avg(total), avg(total - strength)
    FROM (
        SELECT *, avg(total - adjusted_mean) OVER (PARTITION BY ma_sinh_vien) AS strength
        FROM levels JOIN attempts USING (ma_hoc_phan) WHERE iteration < 10
    )
    GROUP BY iteration, ma_hoc_phan
)
SELECT * EXCLUDE (iteration) FROM levels WHERE iteration = 10
