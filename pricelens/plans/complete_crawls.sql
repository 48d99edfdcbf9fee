-- Crawl rows (without html) of runs where every shop's probe answered 200 and its
-- first listing request was not an HTTP error.
WITH per_shop AS (
    SELECT download, line, source,
           bool_or(kind = 'home' AND status_code = 200) AS home_ok,
           bool_or(kind = 'landing' AND status_code < 400) AS landing_ok
    FROM crawl_pages GROUP BY ALL
),
runs AS (
    SELECT download, line FROM per_shop
    WHERE home_ok AND landing_ok AND source IN (SELECT shop_code FROM shops)
    GROUP BY ALL
    HAVING count(DISTINCT source) = (SELECT count(DISTINCT shop_code) FROM shops)
)
SELECT c.page_id, c.source, c.download, c.line, c.kind, c.page, c.url, c.status_code, c.fetched_at
FROM crawl_pages c JOIN runs r ON c.download = r.download AND c.line = r.line
