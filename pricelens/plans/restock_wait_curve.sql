-- Product-limit estimate of the time until a product is back in stock, from every day's state.
WITH days AS (
    SELECT title, source, download, coalesce(max(availability) <= 0, false) AS is_out
    FROM price_history WHERE title IS NOT NULL GROUP BY ALL
),
starts AS (
    SELECT title, source, download AS first_day FROM days
    QUALIFY is_out AND NOT lag(is_out) OVER (PARTITION BY title, source ORDER BY download)
),
ends AS (
    SELECT s.source, s.title, s.first_day, min(d.download) FILTER (NOT d.is_out) AS back, max(d.download) AS last_listed
    FROM starts s JOIN days d ON d.title = s.title AND d.source = s.source AND d.download >= s.first_day GROUP BY ALL
),
lengths AS (SELECT source, coalesce(back, last_listed) - first_day AS days, back IS NOT NULL AS ended FROM ends),
ended AS (SELECT source, days, count(*) AS restocked FROM lengths WHERE ended GROUP BY ALL),
risk AS (
    SELECT e.source, e.days, e.restocked, count(*) AS at_risk
    FROM ended e JOIN lengths l ON l.source = e.source AND l.days >= e.days GROUP BY ALL
)
SELECT source, days::INT AS days, at_risk, restocked,
       product(1 - restocked / at_risk) OVER (PARTITION BY source ORDER BY days) AS still_out
FROM risk
