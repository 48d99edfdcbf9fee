-- Counter sums per 10-second window.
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
)
SELECT window_start, host, name, count(*) AS count, sum(value / rate) AS sum
FROM lines WHERE valid AND kind = 'c' GROUP BY ALL
