-- Last usable price per feed, coin and five-minute step, with distinct tick count and last time.
WITH t AS (
  SELECT DISTINCT tick_id, feed, coin_id, ts, price FROM price_ticks
  WHERE price IS NOT NULL AND NOT isnan(price)),
tb AS (SELECT *, CAST(floor(epoch(ts) / 300) AS BIGINT) AS b FROM t),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY feed, coin_id, b ORDER BY ts DESC, tick_id DESC) AS rn,
         count(*) OVER (PARTITION BY feed, coin_id, b) AS n_ticks
  FROM tb)
SELECT feed, coin_id, to_timestamp(b * 300) AS bucket_start, price, n_ticks, ts AS last_ts
FROM ranked WHERE rn = 1
