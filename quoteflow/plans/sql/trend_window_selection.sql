-- Mean absolute error of trend forecasts over the last 1, 10, 25, 50 and 100 snapshots, per coin.
WITH r AS (SELECT feed, coin_id, CAST(floor(epoch(ts) / 300) AS BIGINT) AS b, arg_max(price, (ts, tick_id)) AS price
           FROM price_ticks WHERE price IS NOT NULL AND NOT isnan(price) GROUP BY ALL),
s AS (SELECT feed, b, row_number() OVER (PARTITION BY feed ORDER BY b) AS sn, lag(b) OVER (PARTITION BY feed ORDER BY b) AS pb
      FROM (SELECT DISTINCT feed, b FROM r)),
j AS (SELECT r.*, s.sn, s.pb FROM r JOIN s USING (feed, b)),
w AS (SELECT a.coin_id, a.feed, a.b, a.pb, a.price, l.w, count(*) AS n, avg(p.b) AS mx, avg(p.price) AS my, regr_slope(p.price, p.b - a.b) AS k
      FROM j a JOIN j q ON q.feed = a.feed AND q.coin_id = a.coin_id AND q.sn = a.sn - 1
      CROSS JOIN (SELECT unnest([1, 10, 25, 50, 100]) AS w) l
      JOIN j p ON p.feed = a.feed AND p.coin_id = a.coin_id AND p.sn BETWEEN a.sn - l.w AND a.sn - 1 GROUP BY ALL),
e AS (SELECT coin_id, w AS window_snapshots, count(*) AS n_scored,
             avg(abs(price - my - CASE WHEN k IS NULL OR isnan(k) THEN 0 ELSE k END * (pb + 1 - mx))) AS mae FROM w GROUP BY ALL)
SELECT *, row_number() OVER (PARTITION BY coin_id ORDER BY mae, window_snapshots) = 1 AS is_best FROM e
