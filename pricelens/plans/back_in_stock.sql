-- Days with stock after a previous listed day without stock.
WITH ds AS (
    SELECT title, source, download, max(availability) AS stock
    FROM price_history WHERE title IS NOT NULL GROUP BY title, source, download
),
l AS (
    SELECT *, lag(download) OVER (PARTITION BY title, source ORDER BY download) AS prev_download,
              lag(stock) OVER (PARTITION BY title, source ORDER BY download) AS prev_stock
    FROM ds
)
SELECT title, source, download, prev_download, stock AS availability
FROM l WHERE stock > 0 AND prev_download IS NOT NULL AND prev_stock <= 0
