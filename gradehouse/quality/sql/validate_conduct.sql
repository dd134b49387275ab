WITH rules AS (
    SELECT unnest([
        ('CTSV-01', count(*), 0::BIGINT, 1.000),
        ('CTSV-02a', count(*), count(*) - count(ma_sinh_vien), 1),
        ('CTSV-02b', count(*), count(*) - count(hoc_ky), 1),
        ('CTSV-03', count(ma_sinh_vien), count(*) FILTER (ma_sinh_vien NOT SIMILAR TO 'B2[1-4]DC[A-Z]{2,3}[0-9]{3}'), 0.93),
        ('CTSV-04', count(hoc_ky), count(*) FILTER (hoc_ky NOT SIMILAR TO 'HK[123]-[0-9]{4}-[0-9]{2}'), 0.993),
        ('CTSV-05', count(*), 0, 1),
        ('CTSV-06', count(score), count(*) FILTER (score NOT BETWEEN 0 AND 100), 0.92),
        ('CTSV-07', count(xep_loai_rl),
            count(*) FILTER (xep_loai_rl NOT IN ('Xuất sắc', 'Tốt', 'Khá', 'Trung bình', 'Yếu', 'Kém')), 0.88),
        ('CTSV-08', count(*), count(*) FILTER (amount < 0), 0.99),
        ('CTSV-09', count(*), 0, 1)
    ]) AS r
    FROM landed_conduct HAVING count(*) > 0
)
SELECT r[1] AS rule, r[2] AS checked, r[3] AS unexpected, r[2] - r[3] >= r[2] * r[4] AS success FROM rules
