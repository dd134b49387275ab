SELECT
    ma_sinh_vien, ma_hoc_ky, credits,
    (CASE year(ngay_bat_dau) WHEN 2021 THEN 440000 WHEN 2022 THEN 460000 WHEN 2023 THEN 484000 WHEN 2024 THEN 508000
          WHEN 2025 THEN 534000 ELSE 460000 END * CASE WHEN is_regular THEN 1 ELSE 1.1 END)::BIGINT AS unit_price,
    credits * unit_price - coalesce(so_tien_mien_giam, 0) AS due,
    greatest(due - coalesce(da_dong, 0), 0) AS owed,
    hoc_phi_phai_dong - due AS billing_gap
FROM (SELECT ma_sinh_vien, ma_hoc_ky, sum(so_tin_chi)::BIGINT AS credits FROM load_enrolment_fact GROUP BY ALL)
JOIN term_order USING (ma_hoc_ky)
LEFT JOIN load_finance_fact USING (ma_sinh_vien, ma_hoc_ky)
