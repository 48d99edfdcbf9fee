SELECT count(*) AS observations FROM price_history
