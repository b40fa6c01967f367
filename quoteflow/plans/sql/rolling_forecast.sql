-- Every snapshot's least-squares refit per feed and coin over the feed's last 50 snapshots.
WITH t AS (
  SELECT DISTINCT tick_id, feed, coin_id, ts, price FROM price_ticks
  WHERE price IS NOT NULL AND NOT isnan(price)),
tb AS (SELECT *, CAST(floor(epoch(ts) / 300) AS BIGINT) AS b FROM t),
r AS (
  SELECT feed, coin_id, b, price FROM (
    SELECT feed, coin_id, b, price,
           row_number() OVER (PARTITION BY feed, coin_id, b ORDER BY ts DESC, tick_id DESC) AS rn
    FROM tb) WHERE rn = 1),
s AS (SELECT feed, b, row_number() OVER (PARTITION BY feed ORDER BY b) AS sn
      FROM (SELECT DISTINCT feed, b FROM r)),
c AS (SELECT DISTINCT feed, coin_id FROM r),
g AS (
  SELECT s.feed, c.coin_id, s.b, s.sn, r.price, CASE WHEN r.price IS NOT NULL THEN s.b * 300 END AS e
  FROM s JOIN c ON s.feed = c.feed
  LEFT JOIN r ON r.feed = s.feed AND r.coin_id = c.coin_id AND r.b = s.b),
f AS (
  SELECT *, count(price) OVER w AS n_points, avg(e) OVER w AS mean_epoch,
         avg(price) OVER w AS mean_price, regr_slope(price, e) OVER w AS k
  FROM g WINDOW w AS (PARTITION BY feed, coin_id ORDER BY sn ROWS BETWEEN 49 PRECEDING AND CURRENT ROW))
SELECT feed, coin_id, to_timestamp(b * 300) AS bucket_start, n_points, mean_epoch, mean_price,
  CASE WHEN isnan(k) THEN NULL ELSE k END AS slope,
  CASE WHEN n_points > 0 THEN mean_price
       + (CASE WHEN k IS NULL OR isnan(k) THEN 0 ELSE k END) * (b * 300 + 300 - mean_epoch) END
    AS next_prediction
FROM f
