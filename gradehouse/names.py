"""English names for the Vietnamese columns that most jobs share."""

STUDENT = "ma_sinh_vien"
COURSE = "ma_hoc_phan"
TERM = "ma_hoc_ky"
INSTRUCTOR = "ma_giang_vien"
ENROLMENT = "ma_dang_ky"
MAJOR = "ma_nganh"
FACULTY = "ma_khoa"
COHORT = "khoa_hoc"
STATUS = "trang_thai_hoc_tap"

CREDITS = "so_tin_chi"
COMPONENTS = ("diem_chuyen_can", "diem_bai_tap", "diem_giua_ky", "diem_cuoi_ky")
EXAM = "diem_cuoi_ky"
TOTAL = "diem_tong_ket"
LETTER = "diem_chu"
POINTS = "diem_he_4"
PASSED = "dat_mon"
RETAKE = "hoc_lai"
GPA = "gpa_he_4"

# In the two feeds "hoc_ky" holds the term code; in the registrar's calendar it holds the term name.
FEED_TERM = "hoc_ky"
