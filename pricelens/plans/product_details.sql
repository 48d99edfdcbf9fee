-- First page of the detail report for the product of the table's lowest id:
-- its rows by download, then availability (nulls last), then id, with the
-- product's min, max and unrounded mean price.
WITH target AS (
    SELECT title, source FROM price_history WHERE id = (SELECT min(id) FROM price_history)
),
rows AS (
    SELECT h.* FROM price_history h JOIN target t
      ON h.title IS NOT DISTINCT FROM t.title AND h.source IS NOT DISTINCT FROM t.source
),
s AS (SELECT min(price) AS min_price, max(price) AS max_price, CAST(avg(price) AS DOUBLE) AS avg_price FROM rows),
ranked AS (
    SELECT CAST(row_number() OVER (ORDER BY download ASC NULLS LAST, availability ASC NULLS LAST, id) AS INTEGER)
           AS position, * FROM rows
)
SELECT r.position, r.id, r.title, r.price, r.availability, r.source, r.download, r.comments,
       s.min_price, s.max_price, s.avg_price
FROM ranked r, s WHERE r.position BETWEEN 1 AND 10
