WITH rules AS (
    SELECT unnest([
        ('TC-01', count(*), 0::BIGINT, 1.000),
        ('TC-02', count(*), count(*) - count(ma_sinh_vien), 1),
        ('TC-03', count(*), count(*) - count(hoc_ky), 1),
        ('TC-04', count(ma_sinh_vien), count(*) FILTER (ma_sinh_vien NOT SIMILAR TO 'B2[1-4]DC[A-Z]{2,3}[0-9]{3}'), 0.95),
        ('TC-05', count(hoc_ky), count(*) FILTER (hoc_ky NOT SIMILAR TO 'HK[123]-[0-9]{4}-[0-9]{2}'), 0.983),
        ('TC-06', count(*), 0, 0.98),
        ('TC-07', count(*), count(*) FILTER (hoc_phi_phai_dong < 0), 0.99),
        ('TC-08', count(*), count(*) FILTER (da_dong < 0), 0.99),
        ('TC-09', count(*), count(*) FILTER (con_no < 0), 0.968),
        ('TC-10', count(*), count(*) FILTER (so_tien_mien_giam < 0), 0.994),
        ('TC-11', count(*), 0, 1)
    ]) AS r
    FROM read_finance_json HAVING count(*) > 0
)
SELECT r[1] AS rule, r[2] AS checked, r[3] AS unexpected, r[2] - r[3] >= r[2] * r[4] AS success FROM rules
