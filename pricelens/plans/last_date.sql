SELECT max(download) AS last_date FROM price_history
