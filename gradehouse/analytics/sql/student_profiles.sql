-- Each student with their placement, results and risk.
SELECT * FROM conform_students JOIN student_gpa USING (ma_sinh_vien) JOIN student_risk USING (ma_sinh_vien)
