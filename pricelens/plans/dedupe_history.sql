-- Each content group of c rows in a batch loaded k times keeps its ceil(c / k) lowest ids.
WITH g AS (
    SELECT download, source, title, price, availability, comments, count(*) AS c
    FROM price_history GROUP BY ALL
),
k AS (SELECT download, source, CASE WHEN min(c) >= 2 THEN min(c) ELSE 1 END AS k FROM g GROUP BY ALL),
r AS (
    SELECT h.*, row_number() OVER (PARTITION BY h.download, h.source, h.title, h.price, h.availability, h.comments
                                   ORDER BY h.id) AS rn,
           count(*) OVER (PARTITION BY h.download, h.source, h.title, h.price, h.availability, h.comments) AS c
    FROM price_history h
)
SELECT r.id, r.title, r.price, r.availability, r.source, r.download, r.comments
FROM r JOIN k ON r.download IS NOT DISTINCT FROM k.download AND r.source IS NOT DISTINCT FROM k.source
WHERE r.rn <= ceil(r.c / k.k)
