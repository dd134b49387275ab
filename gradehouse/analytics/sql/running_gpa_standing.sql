WITH terms AS (
    SELECT ma_sinh_vien, ma_hoc_ky, term_place, sum(diem_he_4 * so_tin_chi) AS points,
           sum(so_tin_chi) FILTER (diem_he_4 IS NOT NULL) AS graded, sum(so_tin_chi) FILTER (dat_mon) AS passed
    FROM load_grade_fact JOIN term_order USING (ma_hoc_ky) WHERE is_regular GROUP BY ALL
)
SELECT
    ma_sinh_vien, ma_hoc_ky, row_number() OVER so_far::INTEGER AS term_no,
    greatest(round((points / nullif(graded, 0))::DECIMAL(28, 10), 4), 0.1)::DECIMAL(5, 4) AS gpa_in_term,
    greatest(round((sum(points) OVER so_far / nullif(sum(graded) OVER so_far, 0))::DECIMAL(28, 10), 4), 0.1)
        ::DECIMAL(5, 4) AS cumulative_gpa,
    coalesce(sum(passed) OVER so_far, 0)::BIGINT AS passed_credits,
    CASE WHEN term_no = 1 THEN 'good' WHEN cumulative_gpa < 0.5 THEN 'dismissed' WHEN cumulative_gpa < 1.5 THEN 'review'
         ELSE 'good' END AS standing,
    cumulative_gpa >= 2.2 AS may_graduate
FROM terms
WINDOW so_far AS (PARTITION BY ma_sinh_vien ORDER BY term_place)
