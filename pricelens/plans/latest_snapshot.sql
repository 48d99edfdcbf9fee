-- History rows of the newest scrape day of the whole table.
SELECT id, title, price, availability, source, download, comments
FROM price_history
WHERE download = (SELECT max(download) FROM price_history)
