SELECT CAST(avg(price) AS DOUBLE) AS avg_price FROM price_history
