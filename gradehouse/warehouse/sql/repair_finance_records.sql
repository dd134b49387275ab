WITH cleaned AS (
    SELECT *, trim(ngay_dong_cuoi, (FROM white_space)) AS day,
           regexp_replace(translate(upper(trim(hoc_ky, (FROM white_space))), '_/', '--'), '^KY', 'HK') AS mended
    FROM finance_records
), read AS (
    SELECT
        *,
        CASE WHEN day NOT LIKE '%0000%' THEN regexp_replace(day, '[0-9]', '9', 'g') END AS shape,
        CASE shape WHEN '9999-99-99' THEN try_strptime(day, '%Y-%m-%d') END AS iso,
        CASE shape WHEN '9999.99.99' THEN try_strptime(day, '%Y.%m.%d') END AS dotted,
        CASE shape WHEN '99/99/9999' THEN try_strptime(day, '%d/%m/%Y') END AS day_first,
        CASE shape WHEN '99-99-9999' THEN try_strptime(day, '%d-%m-%Y') END AS dashed,
        CASE shape WHEN '99/99/9999' THEN try_strptime(day, '%m/%d/%Y') END AS month_first
    FROM cleaned
)
SELECT payload_id, position, ma_sinh_vien, coalesce(known.ma_hoc_ky, repaired.ma_hoc_ky) AS ma_hoc_ky,
       coalesce(iso, dotted, day_first, dashed, month_first)::DATE AS paid_on,
       coalesce(day_first <> month_first, false) AS ambiguous
FROM read r
LEFT JOIN hoc_ky_nam_hoc known ON known.ma_hoc_ky = r.hoc_ky
LEFT JOIN hoc_ky_nam_hoc repaired ON repaired.ma_hoc_ky = r.mended
WHERE known.ma_hoc_ky IS NULL OR day <> '' AND (iso IS NULL OR day <> ngay_dong_cuoi)
