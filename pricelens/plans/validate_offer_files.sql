-- Per landed file: parses, superseded, and counts of offers failing basic checks.
WITH files AS (
    SELECT *, row_number() OVER (PARTITION BY path ORDER BY landed_at DESC, file_id DESC) > 1 AS superseded,
           coalesce(CASE WHEN json_valid(body) THEN json_type(body) END = 'ARRAY', false)
           AND NOT EXISTS (SELECT 1 FROM json_each(CASE WHEN CASE WHEN json_valid(body) THEN json_type(body) END = 'ARRAY' THEN body END) e
                           WHERE json_type(e.value) <> 'OBJECT') AS parsed
    FROM offer_files
),
counts AS (
    SELECT f.file_id, count(e.value) AS offers,
           count(*) FILTER (WHERE e.value IS NOT NULL AND coalesce(json_type(e.value->'Price'), 'NULL')
                            NOT IN ('DOUBLE', 'UBIGINT', 'BIGINT')) AS bad_price,
           count(*) FILTER (WHERE e.value IS NOT NULL AND e.value->>'Status' IS NULL) AS bad_status,
           count(*) FILTER (WHERE e.value IS NOT NULL AND e.value->>'Title' IS NULL) AS bad_title,
           count(*) FILTER (WHERE e.value->>'Download' IS NOT NULL
                            AND e.value->>'Download' <> regexp_extract(f.path, '([0-9]{4}-[0-9]{2}-[0-9]{2})\.json$', 1))
               AS date_mismatch
    FROM files f LEFT JOIN json_each(CASE WHEN f.parsed THEN f.body END) e ON true
    GROUP BY f.file_id
)
SELECT f.file_id, f.path, f.parsed, f.superseded,
       CASE WHEN f.parsed THEN CAST(c.offers AS INTEGER) END AS offers,
       CASE WHEN f.parsed THEN CAST(c.bad_price AS INTEGER) END AS bad_price,
       CASE WHEN f.parsed THEN CAST(c.bad_status AS INTEGER) END AS bad_status,
       CASE WHEN f.parsed THEN CAST(c.bad_title AS INTEGER) END AS bad_title,
       CASE WHEN f.parsed THEN CAST(c.date_mismatch AS INTEGER) END AS date_mismatch
FROM files f JOIN counts c ON c.file_id = f.file_id
