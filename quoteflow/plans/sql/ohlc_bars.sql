-- Five-minute bars per feed and coin: first and last price by event time, extremes, volume.
WITH t AS (
  SELECT DISTINCT tick_id, feed, coin_id, ts, price, volume FROM price_ticks
  WHERE price IS NOT NULL AND NOT isnan(price)),
tb AS (SELECT *, CAST(floor(epoch(ts) / 300) AS BIGINT) AS b FROM t),
ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY feed, coin_id, b ORDER BY ts, tick_id) AS first_rn,
    row_number() OVER (PARTITION BY feed, coin_id, b ORDER BY ts DESC, tick_id DESC) AS last_rn
  FROM tb)
SELECT feed, coin_id, to_timestamp(b * 300) AS bucket_start,
  max(CASE WHEN first_rn = 1 THEN price END) AS open,
  max(price) AS high, min(price) AS low,
  max(CASE WHEN last_rn = 1 THEN price END) AS close,
  sum(volume) AS volume, count(*) AS n_ticks
FROM ranked GROUP BY feed, coin_id, b
