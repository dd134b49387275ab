WITH attended AS (
    SELECT ma_sinh_vien, list(ma_hoc_ky ORDER BY term_place) AS terms
    FROM (SELECT DISTINCT ma_sinh_vien, ma_hoc_ky FROM load_enrolment_fact) JOIN term_order USING (ma_hoc_ky)
    WHERE is_regular GROUP BY ALL
), due AS (
    SELECT ma_sinh_vien, so_tin_chi
    FROM conform_students s
    JOIN attended USING (ma_sinh_vien)
    JOIN hoc_phan c ON c.ma_khoa IN ('KDC', s.ma_khoa) AND hoc_ky_de_xuat BETWEEN 1 AND len(terms)
    QUALIFY bat_buoc OR row_number() OVER (PARTITION BY ma_sinh_vien, hoc_ky_de_xuat, bat_buoc IS TRUE ORDER BY ma_hoc_phan) = 1
)
SELECT ma_sinh_vien, coalesce(terms, []) AS terms, coalesce(credits, 0)::BIGINT AS expected_credits,
       tin_chi_dat AS earned_credits, greatest(expected_credits - earned_credits, 0) AS credits_behind
FROM student_gpa
LEFT JOIN attended USING (ma_sinh_vien)
LEFT JOIN (SELECT ma_sinh_vien, sum(so_tin_chi) AS credits FROM due GROUP BY ALL) USING (ma_sinh_vien)
