WITH amounts AS (
    SELECT *, coalesce(hoc_phi_phai_dong, 0) AS due, coalesce(da_dong, 0) AS paid, coalesce(con_no, 0) AS owed,
           coalesce(so_tien_mien_giam, 0) AS waived,
           list_sum([part::VARCHAR::DECIMAL(30, 15) FOR part IN [owed, -due, paid]]) AS gap
    FROM finance_records
), tested AS (
    SELECT *, unnest([('balance', abs(gap) > 100, owed), ('negative_due', due < 0, due), ('negative_paid', paid < 0, paid),
                      ('empty_waiver', duoc_mien_giam AND waived <= 0, waived)]) AS test
    FROM amounts
)
SELECT payload_id, position, test[1] AS rule, ma_sinh_vien, hoc_ky, test[3] AS amount FROM tested WHERE test[2]
