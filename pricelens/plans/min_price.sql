SELECT min(price) AS min_price FROM price_history
