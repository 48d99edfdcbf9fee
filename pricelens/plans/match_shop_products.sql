WITH titles AS (
  SELECT title, source, arg_max_null(price, (download, id)) AS last_price
  FROM price_history WHERE title IS NOT NULL AND source IN ('FGB', 'MTG') GROUP BY ALL),
words AS (
  SELECT DISTINCT title, source, unnest(regexp_extract_all(lower(nfc_normalize(title)), '[\p{L}\p{Nd}]+')) AS word FROM titles),
weights AS (SELECT word, ln((SELECT count(*) FROM titles) / count(*)) AS weight FROM words GROUP BY word),
weighed AS (SELECT * FROM words JOIN weights USING (word)),
wholes AS (SELECT title, source, sum(weight) AS whole FROM weighed GROUP BY ALL),
shared AS (
  SELECT f.title AS fgb_title, m.title AS mtg_title, sum(f.weight) AS weight
  FROM weighed f JOIN weighed m ON f.word = m.word AND f.source = 'FGB' AND m.source = 'MTG' GROUP BY ALL)
SELECT fgb_title, mtg_title, weight / (f.whole + m.whole - weight) AS similarity, fp.last_price AS fgb_price, mp.last_price AS mtg_price
FROM shared
JOIN wholes f ON f.title = fgb_title AND f.source = 'FGB' JOIN wholes m ON m.title = mtg_title AND m.source = 'MTG'
JOIN titles fp ON fp.title = fgb_title AND fp.source = 'FGB' JOIN titles mp ON mp.title = mtg_title AND mp.source = 'MTG'
WHERE f.whole + m.whole - weight > 0 AND weight / (f.whole + m.whole - weight) >= 0.6
