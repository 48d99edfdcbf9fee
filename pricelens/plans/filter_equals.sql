-- No filter pairs keep every row.
SELECT id, title, price, availability, source, download, comments FROM price_history
