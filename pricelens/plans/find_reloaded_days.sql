-- (day, shop) batches whose every content group repeats at least twice.
WITH g AS (
    SELECT download, source, title, price, availability, comments, count(*) AS c
    FROM price_history GROUP BY ALL
)
SELECT download, source, sum(c) AS rows, CAST(min(c) AS INTEGER) AS loads
FROM g GROUP BY download, source HAVING min(c) >= 2
