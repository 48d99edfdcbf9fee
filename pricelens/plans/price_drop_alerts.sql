WITH days AS (
  SELECT title, source, download, min(price) AS price
  FROM price_history WHERE title IS NOT NULL AND price IS NOT NULL GROUP BY ALL),
steps AS (
  SELECT *, lag(download) OVER w AS prev_download, lag(price) OVER w AS prev_price
  FROM days WHERE download IS NOT NULL WINDOW w AS (PARTITION BY title, source ORDER BY download))
SELECT title, source,
  (SELECT min(id) FROM price_history h
   WHERE h.title = s.title AND h.source IS NOT DISTINCT FROM s.source AND h.download = s.download AND h.price = s.price) AS id,
  price, prev_download, prev_price, (prev_price - price)::DOUBLE / prev_price::DOUBLE AS drop_share
FROM steps s
WHERE download = (SELECT max(download) FROM price_history) AND price < prev_price AND (prev_price - price) * 10 >= prev_price
