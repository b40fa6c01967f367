-- Times under each feed's board: the two latest snapshots and the two forecast targets.
WITH t AS (
  SELECT DISTINCT feed, CAST(floor(epoch(ts) / 300) AS BIGINT) AS b FROM price_ticks
  WHERE price IS NOT NULL AND NOT isnan(price)),
r AS (SELECT feed, b, row_number() OVER (PARTITION BY feed ORDER BY b DESC) AS rk FROM t),
p AS (
  SELECT feed, max(CASE WHEN rk = 2 THEN b END) AS pb, max(CASE WHEN rk = 1 THEN b END) AS ab
  FROM r GROUP BY feed HAVING count(*) FILTER (WHERE rk <= 2) = 2)
SELECT feed, to_timestamp(pb * 300) AS previous_ts, to_timestamp(ab * 300) AS actual_ts,
  to_timestamp(pb * 300 + 300) AS prediction_ts, to_timestamp(ab * 300 + 300) AS next_prediction_ts,
  strftime(to_timestamp(ab * 300 + 300) AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%SZ') AS next_label
FROM p
