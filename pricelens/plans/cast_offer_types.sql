-- Raw offers with a two-place price and a parsed date.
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
)
SELECT file_id, position, title, CAST(price AS DECIMAL(18, 2)) AS price, status, source,
       CASE WHEN regexp_full_match(download, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(download AS DATE) END
           AS download
FROM offers
