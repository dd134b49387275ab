-- The terms numbered in time, and for a regular term the next regular one.
SELECT
    *,
    ma_hoc_ky NOT LIKE '%HK3%' AS is_regular,
    row_number() OVER (ORDER BY ngay_bat_dau NULLS LAST, ma_hoc_ky) AS term_place,
    lead(ma_hoc_ky) OVER (PARTITION BY is_regular ORDER BY ngay_bat_dau NULLS LAST, ma_hoc_ky) AS next_term
FROM hoc_ky_nam_hoc
