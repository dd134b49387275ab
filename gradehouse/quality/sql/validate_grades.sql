WITH rules AS (
    SELECT unnest([
        ('GR-01', count(*), (count(*) < 1000)::BIGINT, 1.000),
        ('GR-02', count(*), count(*) - count(ma_dang_ky), 1),
        ('GR-03', count(*), count(*) - count(diem_tong_ket), 0.97),
        ('GR-04a', count(diem_chuyen_can), count(*) FILTER (diem_chuyen_can NOT BETWEEN 0 AND 10), 0.99),
        ('GR-04b', count(diem_bai_tap), count(*) FILTER (diem_bai_tap NOT BETWEEN 0 AND 10), 0.99),
        ('GR-04c', count(diem_giua_ky), count(*) FILTER (diem_giua_ky NOT BETWEEN 0 AND 10), 0.99),
        ('GR-04d', count(diem_cuoi_ky), count(*) FILTER (diem_cuoi_ky NOT BETWEEN 0 AND 10), 0.994),
        ('GR-04e', count(diem_tong_ket), count(*) FILTER (diem_tong_ket NOT BETWEEN 0 AND 10), 0.99),
        ('GR-05', count(diem_chu), count(*) FILTER (diem_chu NOT IN ('A+', 'A', 'B+', 'B', 'C+', 'C', 'D+', 'D', 'F')), 0.986),
        ('GR-06', count(diem_he_4), count(*) FILTER (diem_he_4 NOT BETWEEN 0 AND 4), 0.99),
        ('GR-07', count(*), 0, 1)
    ]) AS r
    FROM diem_hoc_phan HAVING count(*) > 0
)
SELECT r[1] AS rule, r[2] AS checked, r[3] AS unexpected, r[2] - r[3] >= r[2] * r[4] AS success FROM rules
