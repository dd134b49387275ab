SELECT *, NOT EXISTS (SELECT 1 FROM sinh_vien s WHERE s.ma_sinh_vien = r.ma_sinh_vien) AS unknown_student
FROM feed_keys r
WHERE NOT EXISTS (SELECT 1 FROM dang_ky_hoc_phan e WHERE e.ma_sinh_vien = r.ma_sinh_vien AND e.ma_hoc_ky = r.hoc_ky)
