-- Each observation against its product's rounded all-time mean (products null-safe).
WITH stats AS (
    SELECT title, source,
           CASE WHEN count(price) > 0 THEN CAST(CAST(
               (CASE WHEN sum(price) < 0 THEN -1 ELSE 1 END)
               * ((2 * abs(CAST(sum(price) * 100 AS HUGEINT)) + count(price)) // (2 * count(price)))
           AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(18, 2)) END AS avg_price
    FROM price_history GROUP BY title, source
)
SELECT h.id, h.price, s.avg_price,
       CASE WHEN h.price IS NULL OR s.avg_price IS NULL THEN NULL
            WHEN h.price = s.avg_price THEN 'flat'
            WHEN h.price < s.avg_price THEN 'down' ELSE 'up' END AS trend
FROM price_history h
JOIN stats s ON h.title IS NOT DISTINCT FROM s.title AND h.source IS NOT DISTINCT FROM s.source
