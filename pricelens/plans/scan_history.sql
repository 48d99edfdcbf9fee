-- No range and no shop set: every row.
SELECT id, title, price, availability, source, download, comments FROM price_history
