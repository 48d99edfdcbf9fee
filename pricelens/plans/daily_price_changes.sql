-- Changes of a product's lowest day price between consecutive priced days.
WITH dp AS (
    SELECT title, source, download, min(price) AS day_price
    FROM price_history WHERE title IS NOT NULL AND price IS NOT NULL
    GROUP BY title, source, download
),
l AS (
    SELECT title, source, download, day_price AS price,
           lag(download) OVER (PARTITION BY title, source ORDER BY download) AS prev_download,
           lag(day_price) OVER (PARTITION BY title, source ORDER BY download) AS prev_price
    FROM dp
)
SELECT title, source, download, prev_download, prev_price, price,
       CAST(price - prev_price AS DECIMAL(18, 2)) AS change,
       CASE WHEN prev_price <> 0 THEN CAST((price - prev_price) AS DOUBLE) / CAST(prev_price AS DOUBLE) END
           AS change_pct
FROM l WHERE prev_download IS NOT NULL AND price <> prev_price
