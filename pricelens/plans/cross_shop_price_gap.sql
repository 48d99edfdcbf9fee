-- Titles listed by two or more shops on the latest day, with the cheapest shop and the gap.
WITH per_shop AS (
    SELECT title, source, download, min(price) AS shop_price
    FROM price_history
    WHERE download = (SELECT max(download) FROM price_history)
      AND title IS NOT NULL AND source IS NOT NULL AND price IS NOT NULL
    GROUP BY ALL
)
SELECT title, download, CAST(count(*) AS INTEGER) AS shops,
       arg_min(source, (shop_price, source)) AS cheapest_source,
       min(shop_price) AS lowest_price, max(shop_price) AS highest_price,
       CAST(max(shop_price) - min(shop_price) AS DECIMAL(18, 2)) AS gap
FROM per_shop GROUP BY title, download HAVING count(*) >= 2
