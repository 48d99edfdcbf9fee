SELECT max(price) AS max_price FROM price_history
