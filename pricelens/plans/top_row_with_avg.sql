-- First row by price descending (nulls first, ties by id) with its title group's mean price.
WITH top AS (
    SELECT * FROM price_history ORDER BY price DESC NULLS FIRST, id LIMIT 1
)
SELECT t.id, t.title, t.price, t.availability, t.source, t.download, t.comments,
       (SELECT CAST(avg(h.price) AS DOUBLE) FROM price_history h WHERE h.title IS NOT DISTINCT FROM t.title)
       AS group_avg
FROM top t
