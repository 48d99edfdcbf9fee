-- Every detail request answered with its product's requested page of ten rows.
WITH req AS (
    SELECT r.request_id, r.page, h.title, h.source
    FROM detail_requests r JOIN price_history h ON h.id = r.observation_id
    WHERE r.page >= 1
),
products AS (SELECT DISTINCT title, source FROM req),
rows AS (
    SELECT h.* FROM price_history h JOIN products p
      ON h.title IS NOT DISTINCT FROM p.title AND h.source IS NOT DISTINCT FROM p.source
),
ranked AS (
    SELECT row_number() OVER (PARTITION BY title, source
                              ORDER BY download ASC NULLS LAST, availability ASC NULLS LAST, id) AS position,
           * FROM rows
),
s AS (
    SELECT title, source, min(price) AS min_price, max(price) AS max_price, CAST(avg(price) AS DOUBLE) AS avg_price
    FROM rows GROUP BY title, source
)
SELECT q.request_id, CAST(r.position AS INTEGER) AS position, r.id, r.title, r.price, r.availability, r.source,
       r.download, r.comments, s.min_price, s.max_price, s.avg_price
FROM req q
JOIN ranked r ON r.title IS NOT DISTINCT FROM q.title AND r.source IS NOT DISTINCT FROM q.source
             AND r.position BETWEEN (q.page - 1) * 10 + 1 AND q.page * 10
JOIN s ON s.title IS NOT DISTINCT FROM q.title AND s.source IS NOT DISTINCT FROM q.source
