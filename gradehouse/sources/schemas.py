"""Explicit schemas for all sources. Schema inference is not used."""

FACULTIES = "khoa"
MAJORS = "nganh"
TERMS = "hoc_ky_nam_hoc"
COURSES = "hoc_phan"
INSTRUCTORS = "giang_vien"
CLASSES = "lop_hanh_chinh"
STUDENTS = "sinh_vien"
ENROLMENTS = "dang_ky_hoc_phan"
GRADES = "diem_hoc_phan"

# The registrar's GPA table is optional. It is ingested as is because the quality gate validates its columns.
REGISTRAR_GPA = "tong_hop_ket_qua"

STUDENT_EXTRACTS = "sinh_vien_runs"
CONDUCT_LINES = "ctsv_csv"
FINANCE_RESPONSES = "tai_chinh_json"

CONDUCT = "ctsv"
FINANCE = "tai_chinh"

# Table schemas for the registrar's database.
REGISTRAR = {
    FACULTIES: "ma_khoa string, ten_khoa string, ngay_tao timestamp_ntz",
    MAJORS: "ma_nganh string, ten_nganh string, ma_khoa string, ngay_tao timestamp_ntz",
    TERMS: "ma_hoc_ky string, nam_hoc string, hoc_ky string, ngay_bat_dau date, ngay_ket_thuc date",
    COURSES: """
        ma_hoc_phan string, ma_mon string, ten_mon string, so_tin_chi int, so_gio_ly_thuyet int,
        so_gio_thuc_hanh int, hoc_ky_de_xuat int, bat_buoc boolean, ma_khoa string, ngay_tao timestamp_ntz""",
    INSTRUCTORS: """
        ma_giang_vien string, ho string, ten string, email string, so_dien_thoai string, chuc_danh string,
        trang_thai_cong_tac string, ngay_tuyen_dung date, ma_khoa string, ngay_tao timestamp_ntz,
        ngay_cap_nhat timestamp_ntz""",
    CLASSES: """
        ma_lop string, ten_lop string, khoa_hoc string, ma_nganh string, ma_co_van string,
        ngay_tao timestamp_ntz""",
    STUDENTS: """
        ma_sinh_vien string, ho string, ten string, ngay_sinh date, gioi_tinh string, email string,
        ma_nganh string, ma_lop string, khoa_hoc string, trang_thai_hoc_tap string, ngay_tao timestamp_ntz""",
    ENROLMENTS: """
        ma_dang_ky bigint, ma_sinh_vien string, ma_hoc_phan string, ma_hoc_ky string, ma_giang_vien string,
        ngay_dang_ky date, trang_thai string""",
    GRADES: """
        ma_diem bigint, ma_dang_ky bigint, diem_chuyen_can decimal(4,2), diem_bai_tap decimal(4,2),
        diem_giua_ky decimal(4,2), diem_cuoi_ky decimal(4,2), diem_tong_ket decimal(4,2), diem_chu string,
        diem_he_4 decimal(3,2), dat_mon boolean, hoc_lai boolean, ngay_cham timestamp_ntz,
        ngay_tao timestamp_ntz""",
}

# The eight columns in the student office's CSV files, and the sort key for their rows.
CONDUCT_CELLS = (
    "ma_sinh_vien",
    "hoc_ky",
    "diem_ren_luyen",
    "xep_loai_rl",
    "loai_hoc_bong",
    "muc_tien_hb",
    "hinh_thuc_ky_luat",
    "ly_do_ky_luat",
)
CONDUCT_CELL_SCHEMA = ", ".join(f"{column} string" for column in CONDUCT_CELLS)
CONDUCT_ORDER = ("file_name", "line_no")

# The nine fields in a fee portal record, and the sort key for those records.
FINANCE_FIELDS = {
    "ma_sinh_vien": "string",
    "hoc_ky": "string",
    "hoc_phi_phai_dong": "double",
    "da_dong": "double",
    "con_no": "double",
    "so_tien_mien_giam": "double",
    "duoc_mien_giam": "boolean",
    "ly_do_mien_giam": "string",
    "ngay_dong_cuoi": "string",
}
FINANCE_AMOUNTS = tuple(
    name for name, data_type in FINANCE_FIELDS.items() if data_type == "double"
)
FINANCE_FIELD_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in FINANCE_FIELDS.items()
)
FINANCE_ORDER = ("payload_id", "position")

# Schemas of the Parquet tables in a source data directory.
DELIVERED = {
    **REGISTRAR,
    STUDENT_EXTRACTS: f"run_id string, {REGISTRAR[STUDENTS]}",
    CONDUCT_LINES: f"file_name string, line_no bigint, received_at timestamp_ntz, {CONDUCT_CELL_SCHEMA}",
    FINANCE_RESPONSES: "payload_id bigint, requested_term string, fetched_at timestamp_ntz, body string",
}

# Schemas for a run in the raw zone: the registrar's tables and the records from both feeds.
LANDED = {
    **REGISTRAR,
    CONDUCT: f"file_name string, line_no bigint, {CONDUCT_CELL_SCHEMA}",
    FINANCE: f"payload_id bigint, position bigint, {FINANCE_FIELD_SCHEMA}",
}
