WITH rules AS (
    SELECT unnest([
        ('WH-01', count(*), (count(*) < 100)::BIGINT),
        ('WH-02', count(*), count(*) - count(ma_sinh_vien)),
        ('WH-03', count(ma_sinh_vien), count(ma_sinh_vien) FILTER (copies > 1)),
        ('WH-04', count(gpa_he_4), count(*) FILTER (gpa_he_4 NOT BETWEEN 0 AND 4)),
        ('WH-05', count(muc_do_rui_ro), count(*) FILTER (muc_do_rui_ro NOT IN ('Thấp', 'Trung bình', 'Cao', 'Rất cao'))),
        ('WH-06', count(tong_no_hoc_phi), count(*) FILTER (tong_no_hoc_phi < 0)),
        ('WH-07', count(*), count(*) - count(canh_bao_hoc_vu))
    ]) AS r
    FROM (SELECT *, count(*) OVER (PARTITION BY ma_sinh_vien) AS copies FROM student_summary_rebuild) HAVING count(*) > 0
)
SELECT r[1] AS rule, r[2] AS checked, r[3] AS unexpected, r[3] = 0 AS success FROM rules
