-- First page of the current-offers listing with default options: all shops,
-- empty search, price ascending (nulls last), ten rows; ties by id.
WITH latest AS (
    SELECT * FROM price_history
    WHERE download = (SELECT max(download) FROM price_history)
      AND title IS NOT NULL AND source IS NOT NULL
),
one_per_product AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY title, source ORDER BY id) AS rn FROM latest
    ) WHERE rn = 1
),
stats AS (
    SELECT title, source, max(price) AS max_price, min(price) AS min_price,
           CASE WHEN count(price) > 0 THEN CAST(CAST(
               (CASE WHEN sum(price) < 0 THEN -1 ELSE 1 END)
               * ((2 * abs(CAST(sum(price) * 100 AS HUGEINT)) + count(price)) // (2 * count(price)))
           AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(18, 2)) END AS avg_price
    FROM price_history
    WHERE title IS NOT NULL AND source IS NOT NULL
    GROUP BY title, source
),
ranked AS (
    SELECT CAST(row_number() OVER (ORDER BY o.price ASC NULLS LAST, o.id) AS INTEGER) AS position,
           o.id, o.title, o.price, o.availability, o.source, o.download, o.comments,
           s.max_price, s.min_price, s.avg_price,
           CASE WHEN o.price IS NULL OR s.avg_price IS NULL THEN NULL
                WHEN o.price = s.avg_price THEN 'flat'
                WHEN o.price < s.avg_price THEN 'down' ELSE 'up' END AS trend
    FROM one_per_product o JOIN stats s ON o.title = s.title AND o.source = s.source
)
SELECT * FROM ranked WHERE position BETWEEN 1 AND 10
