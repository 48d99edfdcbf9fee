-- Page 1 of 10 rows over the default listing: total rows, pages and neighbours.
WITH listed AS (
    SELECT DISTINCT title, source FROM price_history
    WHERE download = (SELECT max(download) FROM price_history)
      AND title IS NOT NULL AND source IS NOT NULL
),
t AS (SELECT count(*) AS total FROM listed)
SELECT total,
       CAST(CASE WHEN total = 0 THEN 0 ELSE ceil(total / 10.0) END AS INTEGER) AS pages,
       CAST(1 AS INTEGER) AS page,
       CAST(NULL AS INTEGER) AS prev_page,
       CAST(CASE WHEN 1 < ceil(total / 10.0) THEN 2 END AS INTEGER) AS next_page
FROM t
