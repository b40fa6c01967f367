-- Per coin and five-minute step priced by two or more feeds: feeds, price range, spread.
WITH t AS (
  SELECT DISTINCT tick_id, feed, coin_id, ts, price FROM price_ticks
  WHERE price IS NOT NULL AND NOT isnan(price)),
tb AS (SELECT *, CAST(floor(epoch(ts) / 300) AS BIGINT) AS b FROM t),
r AS (
  SELECT feed, coin_id, b, price FROM (
    SELECT feed, coin_id, b, price,
           row_number() OVER (PARTITION BY feed, coin_id, b ORDER BY ts DESC, tick_id DESC) AS rn
    FROM tb) WHERE rn = 1),
g AS (SELECT coin_id, b, count(*) AS n_feeds, min(price) AS min_price, max(price) AS max_price
      FROM r GROUP BY coin_id, b HAVING count(*) >= 2)
SELECT coin_id, to_timestamp(b * 300) AS bucket_start, n_feeds, min_price, max_price,
  CASE WHEN min_price <> 0 THEN (max_price - min_price) / min_price * 100 END AS spread_pct
FROM g
