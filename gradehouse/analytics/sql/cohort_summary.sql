SELECT
    khoa_hoc, ten_khoa, ten_nganh, count(*) AS tong_sinh_vien,
    round(avg(gpa_he_4)::DECIMAL(28, 10), 2)::DECIMAL(3, 2) AS gpa_trung_binh,
    count(*) FILTER (gpa_he_4 >= 3.6) AS xuat_sac,
    count(*) FILTER (gpa_he_4 BETWEEN 3.2 AND 3.59) AS gioi,
    count(*) FILTER (gpa_he_4 BETWEEN 2.5 AND 3.19) AS kha,
    count(*) FILTER (gpa_he_4 BETWEEN 2 AND 2.49) AS trung_binh,
    count(*) FILTER (gpa_he_4 < 2) AS yeu,
    count(*) FILTER (gpa_he_4 < 2) AS co_canh_bao
FROM conform_students JOIN student_gpa USING (ma_sinh_vien)
GROUP BY ALL
