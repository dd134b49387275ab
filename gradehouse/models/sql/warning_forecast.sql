WITH RECURSIVE states AS (
    SELECT ma_sinh_vien, ma_hoc_ky, next_term, [ma_nganh] AS major, term_place = max(term_place) OVER () AS is_latest,
           CASE WHEN gpa_hoc_ky < 1 THEN 'critical' WHEN gpa_hoc_ky < 2 THEN 'warned' ELSE 'clear' END AS state
    FROM term_gpa JOIN term_order USING (ma_hoc_ky) JOIN sinh_vien USING (ma_sinh_vien) WHERE is_regular
), rates AS (
    SELECT a.major, a.state, coalesce(b.state, 'gone') AS target,
           count(*) / sum(count(*)) OVER (PARTITION BY a.major, a.state) AS rate
    FROM states a LEFT JOIN states b ON b.ma_sinh_vien = a.ma_sinh_vien AND b.ma_hoc_ky = a.next_term
    WHERE NOT a.is_latest GROUP BY a.major, a.state, b.state
), steps AS (
    SELECT major, 0 AS terms_ahead, state, count(*)::DOUBLE AS students FROM states WHERE is_latest GROUP BY major, state
    UNION ALL
    SELECT major, terms_ahead + 1, coalesce(target, state), students * coalesce(rate, 1)
    FROM steps LEFT JOIN rates USING (major, state) WHERE terms_ahead < 4
)
SELECT major[1] AS ma_nganh, terms_ahead, reported AS state, sum(CASE WHEN s.state = reported THEN students ELSE 0 END) AS students
FROM (SELECT *, unnest(['critical', 'warned', 'clear', 'gone']) AS reported FROM steps) s
GROUP BY major, terms_ahead, reported
