-- Five-minute prices that ticks arriving after the step closed (start + 600 s) changed.
WITH t AS (
  SELECT DISTINCT tick_id, feed, coin_id, ts, received_at, price FROM price_ticks
  WHERE price IS NOT NULL AND NOT isnan(price)),
tb AS (SELECT *, CAST(floor(epoch(ts) / 300) AS BIGINT) AS b FROM t),
tc AS (SELECT *, received_at <= to_timestamp(b * 300 + 600) AS on_time FROM tb),
r AS (
  SELECT *,
    row_number() OVER (PARTITION BY feed, coin_id, b ORDER BY ts DESC, tick_id DESC) AS rk_all,
    row_number() OVER (PARTITION BY feed, coin_id, b, on_time ORDER BY ts DESC, tick_id DESC) AS rk_on
  FROM tc),
g AS (
  SELECT feed, coin_id, b, max(CASE WHEN rk_all = 1 THEN price END) AS final_price,
    max(CASE WHEN on_time AND rk_on = 1 THEN price END) AS on_time_price,
    count(*) FILTER (WHERE NOT on_time) AS n_late
  FROM r GROUP BY feed, coin_id, b)
SELECT feed, coin_id, to_timestamp(b * 300) AS bucket_start, on_time_price, final_price, n_late
FROM g WHERE on_time_price IS NULL OR on_time_price <> final_price
