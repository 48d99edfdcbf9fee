WITH days AS (
  SELECT title, source, download, min(price)::DOUBLE AS price
  FROM price_history WHERE title IS NOT NULL AND price > 0 AND download IS NOT NULL GROUP BY ALL),
steps AS (
  SELECT *, ln(price / lag(price) OVER (PARTITION BY title, source ORDER BY download)) AS change FROM days),
daily AS (
  SELECT source, download, count(*) AS priced, count(change) AS compared, coalesce(avg(change), 0) AS change
  FROM steps GROUP BY ALL)
SELECT source, download, priced, compared, 100 * exp(sum(change) OVER (PARTITION BY source ORDER BY download)) AS price_index
FROM daily
