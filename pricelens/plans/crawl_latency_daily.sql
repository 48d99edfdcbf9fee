WITH urls AS (
  SELECT download, line, source, url, count(*) AS fetches, min(fetched_at) AS first_at, max(fetched_at) AS last_at
  FROM crawl_pages GROUP BY ALL)
SELECT download, line, source, (epoch_us(max(last_at)) - epoch_us(min(first_at))) / 60e6 AS minutes,
  count(*) FILTER (url IS NOT NULL AND fetches > 1)::INT AS retried
FROM urls GROUP BY ALL
