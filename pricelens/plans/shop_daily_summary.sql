-- Per scrape day and shop: volumes, distinct titles, in-stock rows, price range and mean.
SELECT download, source, count(*) AS observations, count(DISTINCT title) AS products,
       count(*) FILTER (WHERE availability > 0) AS in_stock,
       min(price) AS min_price, max(price) AS max_price, CAST(avg(price) AS DOUBLE) AS mean_price
FROM price_history GROUP BY download, source
