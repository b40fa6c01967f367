-- The latest board as display text: percent text, N/A markers, change class.
WITH bh AS (
WITH t AS (
  SELECT DISTINCT tick_id, feed, coin_id, ts, price FROM price_ticks
  WHERE price IS NOT NULL AND NOT isnan(price)),
tb AS (SELECT *, CAST(floor(epoch(ts) / 300) AS BIGINT) AS b FROM t),
r AS (
  SELECT feed, coin_id, b, price FROM (
    SELECT feed, coin_id, b, price,
           row_number() OVER (PARTITION BY feed, coin_id, b ORDER BY ts DESC, tick_id DESC) AS rn
    FROM tb) WHERE rn = 1),
s AS (
  SELECT feed, b, row_number() OVER (PARTITION BY feed ORDER BY b) AS sn,
         lag(b) OVER (PARTITION BY feed ORDER BY b) AS pb
  FROM (SELECT DISTINCT feed, b FROM r)),
j AS (SELECT r.*, s.sn, s.pb FROM r JOIN s USING (feed, b)),
f AS (
  SELECT *,
    count(price) OVER w AS n0, avg(b) OVER w AS mx0, avg(price) OVER w AS my0,
    regr_slope(price, b) OVER w AS k0,
    count(price) OVER wp AS n1, avg(b) OVER wp AS mx1, avg(price) OVER wp AS my1,
    regr_slope(price, b) OVER wp AS k1,
    lag(price) OVER o AS lp, lag(sn) OVER o AS lsn
  FROM j
  WINDOW w AS (PARTITION BY feed, coin_id ORDER BY sn RANGE BETWEEN 49 PRECEDING AND CURRENT ROW),
         wp AS (PARTITION BY feed, coin_id ORDER BY sn RANGE BETWEEN 50 PRECEDING AND 1 PRECEDING),
         o AS (PARTITION BY feed, coin_id ORDER BY sn)),
g AS (
  SELECT feed, coin_id, b, sn, price,
    CASE WHEN lsn = sn - 1 THEN lp END AS previous,
    CASE WHEN n1 > 0 THEN my1 + (CASE WHEN k1 IS NULL OR isnan(k1) THEN 0 ELSE k1 END) * (pb + 1 - mx1) END
      AS prediction,
    CASE WHEN n0 > 0 THEN my0 + (CASE WHEN k0 IS NULL OR isnan(k0) THEN 0 ELSE k0 END) * (b + 1 - mx0) END
      AS next_prediction
  FROM f)
SELECT feed, coin_id, to_timestamp(b * 300) AS bucket_start, previous, price AS actual,
  CASE WHEN previous <> 0 THEN (price - previous) / previous * 100 END AS pct_change,
  prediction,
  CASE WHEN prediction <> 0 THEN (price - prediction) / prediction * 100 END AS prediction_error,
  next_prediction
FROM g WHERE sn > 1
)
, lb AS (SELECT * FROM bh WHERE bucket_start = (SELECT max(bucket_start) FROM bh x WHERE x.feed = bh.feed))
SELECT feed, coin_id,
  CASE WHEN pct_change IS NULL THEN 'N/A%' ELSE
    (CASE WHEN pct_change < 0 THEN '-' ELSE '' END)
    || CAST(CAST(floor(floor(abs(pct_change) * 100 + 0.5) / 100) AS HUGEINT) AS VARCHAR) || '.'
    || lpad(CAST(CAST(floor(abs(pct_change) * 100 + 0.5) AS HUGEINT) % 100 AS VARCHAR), 2, '0') || '%' END AS pct_text,
  CASE WHEN prediction_error IS NULL THEN 'N/A%' ELSE
    (CASE WHEN prediction_error < 0 THEN '-' ELSE '' END)
    || CAST(CAST(floor(floor(abs(prediction_error) * 100 + 0.5) / 100) AS HUGEINT) AS VARCHAR) || '.'
    || lpad(CAST(CAST(floor(abs(prediction_error) * 100 + 0.5) AS HUGEINT) % 100 AS VARCHAR), 2, '0') || '%' END AS error_text,
  CASE WHEN prediction IS NULL THEN 'N/A' END AS prediction_shown,
  CASE WHEN next_prediction IS NULL THEN 'N/A' END AS next_shown,
  CASE WHEN pct_change < 0 THEN 'negative' ELSE 'positive' END AS direction
FROM lb
