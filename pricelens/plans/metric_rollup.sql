-- One row per 10-second window, host, metric and kind; columns that do not apply are null.
WITH p AS (
    SELECT seq, ts, host, line,
           regexp_extract(line, '^([^:|[:space:]]+):([^|]*)\|(c|g|s|ms|h)(\|@([^|]*))?$', 1) AS n,
           regexp_extract(line, '^([^:|[:space:]]+):([^|]*)\|(c|g|s|ms|h)(\|@([^|]*))?$', 2) AS v,
           regexp_extract(line, '^([^:|[:space:]]+):([^|]*)\|(c|g|s|ms|h)(\|@([^|]*))?$', 3) AS k,
           regexp_extract(line, '^([^:|[:space:]]+):([^|]*)\|(c|g|s|ms|h)(\|@([^|]*))?$', 4) AS has_rate,
           regexp_extract(line, '^([^:|[:space:]]+):([^|]*)\|(c|g|s|ms|h)(\|@([^|]*))?$', 5) AS r
    FROM metric_lines
),
q AS (
    SELECT *,
           CASE WHEN has_rate = '' THEN 1.0
                WHEN regexp_full_match(r, '([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(r AS DOUBLE) END AS rate_v,
           CASE WHEN k = 's' THEN v <> ''
                ELSE regexp_full_match(v, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') END AS value_ok
    FROM p
),
parsed AS (
    SELECT seq, ts, host, line,
           coalesce(k <> '' AND value_ok AND rate_v > 0 AND rate_v <= 1, false) AS valid,
           n, k, v, rate_v
    FROM q
),
lines AS (
    SELECT seq, ts, host, valid,
           CASE WHEN valid THEN replace(n, '.', '_') END AS name,
           CASE WHEN valid THEN k END AS kind,
           CASE WHEN valid AND k <> 's' THEN CAST(v AS DOUBLE) END AS value,
           CASE WHEN valid THEN k = 'g' AND regexp_matches(v, '^[+-]') END AS is_delta,
           CASE WHEN valid AND k = 's' THEN v END AS member,
           CASE WHEN valid THEN rate_v END AS rate,
           to_timestamp(floor(epoch_us(ts) / 10000000) * 10) AS window_start
    FROM parsed
),
g AS (SELECT * FROM lines WHERE valid AND kind = 'g'),
last_set AS (
    SELECT window_start, host, name, arg_max(value, (ts, seq)) AS set_value, max((ts, seq)) AS set_at
    FROM g WHERE NOT is_delta GROUP BY ALL
),
gauges AS (
    SELECT g.window_start, g.host, g.name,
           coalesce(any_value(s.set_value), 0.0)
           + coalesce(sum(CASE WHEN g.is_delta AND (s.set_at IS NULL OR (g.ts, g.seq) > s.set_at) THEN g.value END),
                      0.0) AS value
    FROM g LEFT JOIN last_set s ON g.window_start = s.window_start AND g.host = s.host AND g.name = s.name
    GROUP BY g.window_start, g.host, g.name
),
t AS (SELECT *, CAST(floor(1.0 / rate) AS BIGINT) AS w FROM lines WHERE valid AND kind IN ('ms', 'h')),
ts1 AS (
    SELECT window_start, host, name, kind, sum(w) AS count, sum(w * value) AS sum, min(value) AS min,
           max(value) AS max, sum(w * value) / sum(w) AS mean
    FROM t GROUP BY ALL
),
timings AS (
    SELECT s.window_start, s.host, s.name, s.kind, s.count, s.sum, s.mean, s.min, s.max,
           sqrt(sum(t.w * (t.value - s.mean) * (t.value - s.mean)) / s.count) AS stddev
    FROM ts1 s JOIN t ON t.window_start = s.window_start AND t.host = s.host AND t.name = s.name AND t.kind = s.kind
    GROUP BY s.window_start, s.host, s.name, s.kind, s.count, s.sum, s.mean, s.min, s.max
)
SELECT window_start, host, name, 'c' AS kind, count(*) AS count, sum(value / rate) AS sum, NULL::DOUBLE AS value,
       NULL::BIGINT AS distinct_count, NULL::DOUBLE AS mean, NULL::DOUBLE AS min, NULL::DOUBLE AS max,
       NULL::DOUBLE AS stddev
FROM lines WHERE valid AND kind = 'c' GROUP BY window_start, host, name
UNION ALL
SELECT window_start, host, name, 'g', NULL, NULL, value, NULL, NULL, NULL, NULL, NULL FROM gauges
UNION ALL
SELECT window_start, host, name, 's', NULL, NULL, NULL, count(DISTINCT member), NULL, NULL, NULL, NULL
FROM lines WHERE valid AND kind = 's' GROUP BY window_start, host, name
UNION ALL
SELECT window_start, host, name, kind, count, sum, NULL, NULL, mean, min, max, stddev FROM timings
