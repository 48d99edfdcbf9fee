-- All-time statistics per product; null titles form one group; the mean is
-- exact and rounded half away from zero to two places.
SELECT title, source, max(price) AS max_price, min(price) AS min_price,
       CASE WHEN count(price) > 0 THEN CAST(CAST(
           (CASE WHEN sum(price) < 0 THEN -1 ELSE 1 END)
           * ((2 * abs(CAST(sum(price) * 100 AS HUGEINT)) + count(price)) // (2 * count(price)))
       AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(18, 2)) END AS avg_price
FROM price_history
GROUP BY title, source
