-- First and last listing day, days seen, first and last price per titled product.
SELECT title, source, min(download) AS first_seen, max(download) AS last_seen,
       CAST(count(DISTINCT download) AS INTEGER) AS days_seen,
       arg_min_null(price, (download, id)) AS first_price,
       arg_max_null(price, (download, id)) AS last_price
FROM price_history WHERE title IS NOT NULL GROUP BY title, source
