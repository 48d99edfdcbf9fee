-- Units in stock from each offer's stock text.
WITH elems AS (
    SELECT f.file_id, CAST(e.key AS INTEGER) + 1 AS position, e.value AS v
    FROM offer_files f,
         json_each(CASE WHEN CASE WHEN json_valid(f.body) THEN json_type(f.body) END = 'ARRAY' THEN f.body END) e
    WHERE json_type(e.value) = 'OBJECT'
),
offers AS (
    SELECT file_id, position, v->>'Title' AS title,
           CASE WHEN json_type(v->'Price') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(v->>'Price' AS DOUBLE) END
               AS price,
           v->>'Status' AS status, v->>'Source' AS source, v->>'Download' AS download
    FROM elems
),
stocked AS (
    SELECT *,
           CASE WHEN source = 'FGB' THEN
                CASE WHEN strpos(status, ':') > 0
                     THEN regexp_replace(split_part(status, ':', 2), '^\s+|\s+$', '', 'g') END
                ELSE status END AS stock_text
    FROM offers
),
typed AS (
    SELECT *,
           CASE WHEN regexp_full_match(regexp_replace(stock_text, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?')
                THEN TRY_CAST(regexp_extract(regexp_replace(stock_text, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+')
                              AS INTEGER) END AS units
    FROM stocked
),
normalized AS (
    SELECT file_id, position, title, CAST(price AS DECIMAL(18, 2)) AS price, coalesce(units, 0) AS availability,
           source,
           CASE WHEN regexp_full_match(download, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN TRY_CAST(download AS DATE) END AS download,
           CASE WHEN units IS NOT NULL THEN 'Dostępny' ELSE stock_text END AS comments
    FROM typed
)
SELECT file_id, position, source, stock_text, coalesce(units, 0) AS availability FROM typed
