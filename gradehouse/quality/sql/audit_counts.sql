-- The audit's findings without their examples, which may be any true offenders.
WITH counts (check_name, n) AS (
    SELECT source || '_unknown_student', count(*)
    FROM (SELECT DISTINCT source, ma_sinh_vien FROM feed_keys) ANTI JOIN sinh_vien USING (ma_sinh_vien) GROUP BY source
    UNION ALL SELECT source || '_not_enrolled', count(*) FROM unmatched_feed_records GROUP BY source
    UNION ALL SELECT source || '_after_dropout', count(*) FROM records_after_dropout GROUP BY source
    UNION ALL SELECT 'conduct_repeats', sum(conduct_repeats) FROM feed_counts_by_term
    UNION ALL SELECT 'finance_repeats', sum(finance_repeats) FROM feed_counts_by_term
    UNION ALL SELECT rule, count(*) FROM finance_rule_violations GROUP BY rule
    UNION ALL SELECT rule, count(*) FROM conduct_rule_violations GROUP BY rule
    UNION ALL SELECT rule, count(*) FROM grade_rule_violations GROUP BY rule
    UNION ALL SELECT 'term_counts', count(hoc_ky) FROM feed_counts_by_term WHERE difference <> 0
    UNION ALL SELECT 'id_format', count(*) FROM sinh_vien WHERE ma_sinh_vien NOT SIMILAR TO 'B2[1-4]DC[A-Z]{2,3}[0-9]{3}'
    UNION ALL SELECT 'weak_graduates', below_two FROM gpa_by_status WHERE trang_thai_hoc_tap = 'Tốt nghiệp'
)
SELECT check_name, CASE WHEN check_name IN ('wrong_label', 'term_counts') THEN 'warning' ELSE 'error' END AS severity,
       n::BIGINT AS n
FROM counts WHERE n > 0
