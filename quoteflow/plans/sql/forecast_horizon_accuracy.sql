-- Trend forecast error by steps ahead (1 to 6) per coin: the fit over the feed's last 50 snapshots
-- at each priced snapshot, evaluated k steps later and compared with the price there.
WITH t AS (
  SELECT DISTINCT tick_id, feed, coin_id, ts, price FROM price_ticks
  WHERE price IS NOT NULL AND NOT isnan(price)),
tb AS (SELECT *, CAST(floor(epoch(ts) / 300) AS BIGINT) AS b FROM t),
r AS (
  SELECT feed, coin_id, b, price FROM (
    SELECT feed, coin_id, b, price,
           row_number() OVER (PARTITION BY feed, coin_id, b ORDER BY ts DESC, tick_id DESC) AS rn
    FROM tb) WHERE rn = 1),
s AS (SELECT feed, b, row_number() OVER (PARTITION BY feed ORDER BY b) AS sn FROM (SELECT DISTINCT feed, b FROM r)),
j AS (SELECT r.*, s.sn FROM r JOIN s USING (feed, b)),
f AS (
  SELECT *, count(price) OVER w AS n0, avg(b) OVER w AS mx0, avg(price) OVER w AS my0,
         regr_slope(price, b) OVER w AS k0
  FROM j WINDOW w AS (PARTITION BY feed, coin_id ORDER BY sn RANGE BETWEEN 49 PRECEDING AND CURRENT ROW)),
a AS (
  SELECT f.feed, f.coin_id, k AS steps_ahead, f.b + k AS tb,
         my0 + (CASE WHEN k0 IS NULL OR isnan(k0) THEN 0 ELSE k0 END) * (f.b + k - mx0) AS forecast
  FROM f, range(1, 7) AS h(k)),
e AS (
  SELECT a.coin_id, a.steps_ahead,
         CASE WHEN a.forecast <> 0 THEN (r.price - a.forecast) / a.forecast * 100 END AS err
  FROM a JOIN r ON r.feed = a.feed AND r.coin_id = a.coin_id AND r.b = a.tb)
SELECT coin_id, steps_ahead, count(err) AS n, avg(abs(err)) AS mape, avg(err) AS bias
FROM e GROUP BY coin_id, steps_ahead
