WITH keyed (table_name, student, course, term, has_course, is_orphan) AS (
    SELECT 'fact_hoc_tap', ma_sinh_vien, ma_hoc_phan, ma_hoc_ky, true, e.ma_dang_ky IS NULL
    FROM diem_hoc_phan g LEFT JOIN dang_ky_hoc_phan e ON e.ma_dang_ky = g.ma_dang_ky
    UNION ALL
    SELECT 'fact_dang_ky', upper(trim(ma_sinh_vien, (FROM white_space))), ma_hoc_phan, ma_hoc_ky, true, false
    FROM dang_ky_hoc_phan
    UNION ALL
    SELECT 'fact_ctsv', upper(trim(ma_sinh_vien, (FROM white_space))), NULL, trim(hoc_ky, (FROM white_space)), false, false
    FROM conduct_records
    UNION ALL
    SELECT 'fact_tai_chinh', upper(trim(ma_sinh_vien, (FROM white_space))), NULL, hoc_ky, false, false
    FROM finance_records
), judged AS (
    SELECT table_name, CASE
        WHEN is_orphan THEN 'no_enrolment'
        WHEN coalesce(trim(student, characters), '') = '' OR coalesce(trim(term, characters), '') = ''
            OR has_course AND coalesce(trim(course, characters), '') = '' THEN 'blank_key'
        WHEN student NOT IN (SELECT ma_sinh_vien FROM sinh_vien) THEN 'unknown_student'
        WHEN has_course AND course NOT IN (SELECT ma_hoc_phan FROM hoc_phan) THEN 'unknown_course'
        WHEN term NOT IN (SELECT ma_hoc_ky FROM hoc_ky_nam_hoc) THEN 'unknown_term'
        WHEN row_number() OVER (PARTITION BY table_name, student, course, term) = 1 THEN 'loaded'
        ELSE 'superseded' END AS outcome
    FROM (SELECT *, (FROM white_space) AS characters FROM keyed)
)
SELECT table_name, outcome, count(*) AS row_count FROM judged GROUP BY ALL
