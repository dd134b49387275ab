-- The distinct lines of the files that count, with empty cells as nulls and the two numbers read.
SELECT
    *,
    TRY_CAST(regexp_extract(trim(diem_ren_luyen, (FROM white_space)), '^[+-]?[0-9]+(\.[0-9]+)?$') AS DECIMAL(32, 20)) AS score,
    TRY_CAST(regexp_extract(trim(muc_tien_hb, (FROM white_space)), '^[+-]?[0-9]+(\.[0-9]+)?$') AS DECIMAL(32, 20)) AS amount
FROM (
    SELECT DISTINCT
        file_name,
        line_no,
        nullif(nullif(nullif(nullif(
            COLUMNS(* EXCLUDE (file_name, line_no, received_at)), ''), 'NULL'), 'null'), 'N/A') AS "\0"
    FROM ctsv_csv
    WHERE starts_with(file_name, 'ctsv_') AND ends_with(file_name, '.csv') AND file_name NOT ILIKE '%all%'
)
