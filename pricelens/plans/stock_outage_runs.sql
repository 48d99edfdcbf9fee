WITH days AS (
  SELECT title, source, download, coalesce(max(availability) <= 0, false) AS is_out
  FROM price_history WHERE title IS NOT NULL AND download IS NOT NULL GROUP BY ALL),
placed AS (
  SELECT *, row_number() OVER (PARTITION BY title, source ORDER BY download)
          - row_number() OVER (PARTITION BY title, source, is_out ORDER BY download) AS run
  FROM days)
SELECT title, source, min(download) AS first_day, max(download) AS last_day, count(*)::INT AS listed_days
FROM placed WHERE is_out GROUP BY title, source, run
