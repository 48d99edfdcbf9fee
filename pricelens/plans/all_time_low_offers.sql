-- Latest-day offers priced at their product's all-time minimum.
WITH stats AS (
    SELECT title, source, max(price) AS max_price, min(price) AS min_price,
           CASE WHEN count(price) > 0 THEN CAST(CAST(
               (CASE WHEN sum(price) < 0 THEN -1 ELSE 1 END)
               * ((2 * abs(CAST(sum(price) * 100 AS HUGEINT)) + count(price)) // (2 * count(price)))
           AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(18, 2)) END AS avg_price
    FROM price_history GROUP BY title, source
)
SELECT h.id, h.title, h.source, h.price, s.min_price, s.max_price, s.avg_price
FROM price_history h JOIN stats s ON h.title = s.title AND h.source = s.source
WHERE h.download = (SELECT max(download) FROM price_history) AND h.price = s.min_price
