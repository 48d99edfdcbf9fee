-- Longest series of a shop's load days on which a row's content stands equally often.
WITH days AS (
    SELECT source, download, row_number() OVER (PARTITION BY source ORDER BY download) AS n
    FROM (SELECT DISTINCT source, download FROM price_history)
),
daily AS (
    SELECT title, price, availability, h.source, comments, download, n, count(*) AS copies
    FROM price_history h JOIN days USING (source, download) GROUP BY ALL
),
marked AS (
    SELECT *, lag(n) OVER content_days IS DISTINCT FROM n - 1 OR lag(copies) OVER content_days <> copies AS begins
    FROM daily WINDOW content_days AS (PARTITION BY title, price, availability, source, comments ORDER BY n)
),
numbered AS (
    SELECT *, count(*) FILTER (begins) OVER (PARTITION BY title, price, availability, source, comments ORDER BY n) AS period
    FROM marked
)
SELECT title, price, availability, source, comments, min(download) AS first_day, max(download) AS last_day, any_value(copies) AS copies
FROM numbered GROUP BY title, price, availability, source, comments, period
