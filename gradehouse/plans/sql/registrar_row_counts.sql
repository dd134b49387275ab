-- The rows of each of the registrar's tables.
SELECT 'khoa' AS dataset, count(*) AS row_count FROM khoa
UNION ALL SELECT 'nganh', count(*) FROM nganh
UNION ALL SELECT 'hoc_ky_nam_hoc', count(*) FROM hoc_ky_nam_hoc
UNION ALL SELECT 'hoc_phan', count(*) FROM hoc_phan
UNION ALL SELECT 'giang_vien', count(*) FROM giang_vien
UNION ALL SELECT 'lop_hanh_chinh', count(*) FROM lop_hanh_chinh
UNION ALL SELECT 'sinh_vien', count(*) FROM sinh_vien
UNION ALL SELECT 'dang_ky_hoc_phan', count(*) FROM dang_ky_hoc_phan
UNION ALL SELECT 'diem_hoc_phan', count(*) FROM diem_hoc_phan
