-- Every record in a usable response, with each field null unless it is of the right kind.
WITH documents AS (
    SELECT DISTINCT payload_id, TRY_CAST(body AS JSON) AS document FROM tai_chinh_json WHERE json_valid(body)
), lists AS (
    SELECT payload_id, CASE json_type(document) WHEN 'ARRAY' THEN document ELSE document -> '$.data' END -> '$[*]' AS items
    FROM documents
), elements AS (
    SELECT payload_id, generate_subscripts(items, 1) AS position, unnest(items) AS element FROM lists
), objects AS (
    SELECT payload_id, position,
           CASE json_type(element) WHEN 'VARCHAR' THEN TRY_CAST(element ->> '$' AS JSON) ELSE element END AS record
    FROM elements
), fields AS (
    SELECT
        payload_id,
        position,
        [CASE WHEN json_type(record -> name) = 'VARCHAR' THEN record ->> name END
         FOR name IN ['ma_sinh_vien', 'hoc_ky', 'ly_do_mien_giam', 'ngay_dong_cuoi']] AS texts,
        [CASE WHEN abs(amount) < 1e12 THEN amount END FOR amount IN [
            TRY_CAST(CASE
                WHEN json_type(record -> name) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN record ->> name
                WHEN json_type(record -> name) = 'VARCHAR'
                    THEN regexp_extract(trim(record ->> name, characters), '^[+-]?[0-9]+(\.[0-9]+)?$')
            END AS DOUBLE)
            FOR name IN ['hoc_phi_phai_dong', 'da_dong', 'con_no', 'so_tien_mien_giam']]] AS amounts,
        CASE WHEN json_type(record -> 'duoc_mien_giam') = 'BOOLEAN' THEN (record ->> 'duoc_mien_giam') = 'true' END AS flag
    FROM (SELECT *, (FROM white_space) AS characters FROM objects)
    WHERE json_type(record) = 'OBJECT'
)
SELECT payload_id, position, texts[1] AS ma_sinh_vien, texts[2] AS hoc_ky, amounts[1] AS hoc_phi_phai_dong,
       amounts[2] AS da_dong, amounts[3] AS con_no, amounts[4] AS so_tien_mien_giam, flag AS duoc_mien_giam,
       texts[3] AS ly_do_mien_giam, texts[4] AS ngay_dong_cuoi
FROM fields
