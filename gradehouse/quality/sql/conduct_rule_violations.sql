WITH labelled AS (
    SELECT *, (FROM white_space) AS characters,
           CASE WHEN score >= 90 THEN 'Xuất sắc' WHEN score >= 80 THEN 'Tốt' WHEN score >= 65 THEN 'Khá'
                WHEN score >= 50 THEN 'Trung bình' WHEN score >= 35 THEN 'Yếu' WHEN score < 35 THEN 'Kém' END AS expected_label
    FROM conduct_records
), tested AS (
    SELECT *, unnest([
        ('score_range', score < 0 OR score > 100),
        ('wrong_label', score IS NOT NULL AND trim(xep_loai_rl, characters) IS DISTINCT FROM expected_label),
        ('empty_scholarship', trim(loai_hoc_bong, characters) <> '' AND coalesce(amount, 0) <= 0),
        ('missing_reason', trim(hinh_thuc_ky_luat, characters) <> '' AND coalesce(trim(ly_do_ky_luat, characters), '') = '')
    ]) AS test
    FROM labelled
)
SELECT file_name, line_no, test[1] AS rule, ma_sinh_vien, hoc_ky, expected_label FROM tested WHERE test[2]
