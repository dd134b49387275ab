SELECT DISTINCT replace(upper(trim(f.hoc_ky, (FROM white_space))), '_', '-') AS hoc_ky
FROM finance_records f
WHERE trim(f.hoc_ky, (FROM white_space)) <> ''
