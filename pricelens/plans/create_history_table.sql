-- The existing table keeps its rows.
SELECT id, title, price, availability, source, download, comments FROM price_history
