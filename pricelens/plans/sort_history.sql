-- Every history row positioned by download, then availability (nulls last), then id.
SELECT row_number() OVER (ORDER BY download ASC NULLS LAST, availability ASC NULLS LAST, id) AS position,
       id, title, price, availability, source, download, comments
FROM price_history
