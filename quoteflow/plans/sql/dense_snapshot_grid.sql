-- Each feed's snapshots x coins, numbered snapshots, null price where the coin has no tick.
WITH t AS (
  SELECT DISTINCT tick_id, feed, coin_id, ts, price FROM price_ticks
  WHERE price IS NOT NULL AND NOT isnan(price)),
tb AS (SELECT *, CAST(floor(epoch(ts) / 300) AS BIGINT) AS b FROM t),
r AS (
  SELECT feed, coin_id, b, price FROM (
    SELECT feed, coin_id, b, price,
           row_number() OVER (PARTITION BY feed, coin_id, b ORDER BY ts DESC, tick_id DESC) AS rn
    FROM tb) WHERE rn = 1),
s AS (SELECT feed, b, row_number() OVER (PARTITION BY feed ORDER BY b) AS snapshot_no
      FROM (SELECT DISTINCT feed, b FROM r)),
c AS (SELECT DISTINCT feed, coin_id FROM r)
SELECT s.feed, c.coin_id, to_timestamp(s.b * 300) AS bucket_start, s.snapshot_no, r.price
FROM s JOIN c ON s.feed = c.feed
LEFT JOIN r ON r.feed = s.feed AND r.coin_id = c.coin_id AND r.b = s.b
