-- Report labels for every product of the default listing.
WITH latest AS (
    SELECT * FROM price_history
    WHERE download = (SELECT max(download) FROM price_history) AND title IS NOT NULL AND source IS NOT NULL
),
one AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY title, source ORDER BY id) rn FROM latest) WHERE rn = 1),
stats AS (
    SELECT title, source, max(price) AS max_price, min(price) AS min_price, CAST(CAST(sum(price) * 100 AS HUGEINT) AS DOUBLE) / CAST(count(price) * 100 AS DOUBLE) AS mean,
           CASE WHEN count(price) > 0 THEN CAST(CAST(
               (CASE WHEN sum(price) < 0 THEN -1 ELSE 1 END)
               * ((2 * abs(CAST(sum(price) * 100 AS HUGEINT)) + count(price)) // (2 * count(price)))
           AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(18, 2)) END AS avg_price
    FROM price_history WHERE title IS NOT NULL GROUP BY title, source
)
SELECT o.title, o.source,
       CAST(CAST(o.price AS DOUBLE) AS VARCHAR) || ' zł' AS price_label,
       replace(CAST(CAST(s.min_price AS DOUBLE) AS VARCHAR), '.', ',') || ' zł' AS min_label,
       replace(CAST(CAST(s.max_price AS DOUBLE) AS VARCHAR), '.', ',') || ' zł' AS max_label,
       replace(CAST(s.avg_price AS VARCHAR), '.', ',') || ' zł' AS avg_label,
       printf('%.1f', s.mean) AS detail_avg_label
FROM one o JOIN stats s ON o.title = s.title AND o.source = s.source
