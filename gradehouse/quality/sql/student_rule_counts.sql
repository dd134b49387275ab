-- The student rules for today's table, under a null run id, and for every archived extract.
WITH students AS (
    SELECT *, count(*) OVER (PARTITION BY run_id, ma_sinh_vien) AS copies
    FROM (SELECT * FROM sinh_vien_runs UNION ALL BY NAME SELECT * FROM sinh_vien)
), rules AS (
    SELECT run_id, unnest([
        ('SV-01', count(*), (count(*) < 100)::BIGINT, 1.000),
        ('SV-02a', count(*), count(*) - count(ma_sinh_vien), 1),
        ('SV-02b', count(*), count(*) - count(ho), 1),
        ('SV-02c', count(*), count(*) - count(ten), 1),
        ('SV-02d', count(*), count(*) - count(email), 1),
        ('SV-02e', count(*), count(*) - count(khoa_hoc), 1),
        ('SV-02f', count(*), count(*) - count(ma_nganh), 1),
        ('SV-03', count(ma_sinh_vien), count(ma_sinh_vien) FILTER (copies > 1), 1),
        ('SV-04', count(ma_sinh_vien), count(*) FILTER (ma_sinh_vien NOT SIMILAR TO 'B2[1-4]DC[A-Z]{2,3}[0-9]{3}'), 1),
        ('SV-05', count(khoa_hoc), count(*) FILTER (khoa_hoc NOT IN ('B21', 'B22', 'B23', 'B24')), 1),
        ('SV-06', count(trang_thai_hoc_tap),
            count(*) FILTER (trang_thai_hoc_tap NOT IN ('Đang học', 'Bảo lưu', 'Thôi học', 'Tốt nghiệp')), 0.97),
        ('SV-07', count(email), count(*) FILTER (NOT regexp_matches(email, '@.*\.')), 0.98),
        ('SV-08', count(ma_nganh), count(*) FILTER (ma_nganh NOT IN ('KETOAN', 'CNTT', 'DTVT')), 1),
        ('SV-09', count(*), 0, 1)
    ]) AS r
    FROM students GROUP BY run_id
)
SELECT run_id, r[1] AS rule, r[2] AS checked, r[3] AS unexpected, r[2] - r[3] >= r[2] * r[4] AS success FROM rules
