-- Per backfill run: requests, accepted bodies, aligned, complete and one-coin snapshots.
WITH h AS (
  SELECT *, coalesce(json_valid(body) AND json_type(body) = 'OBJECT', false) AS is_object
  FROM (SELECT DISTINCT ON (request_id) * FROM history_responses)),
hp AS (
  SELECT *,
    CASE WHEN is_object AND json_type(body, '$.status.error_message') = 'VARCHAR'
         THEN json_extract_string(body, '$.status.error_message') END AS error_message,
    is_object AND coalesce(json_type(body, '$.data.quotes') = 'ARRAY', false) AS has_data
  FROM h),
hr AS (
  SELECT *, CASE WHEN body IS NULL THEN 'no_body' WHEN NOT is_object THEN 'not_json'
                 WHEN error_message IS NOT NULL AND error_message <> '' THEN 'provider_error'
                 WHEN NOT has_data THEN 'no_data' END AS reason
  FROM hp),
he AS (
  SELECT request_id, feed, coin_id, time_start, time_end, reason, is_object, error_message, i AS position,
         qs[i] AS q
  FROM (SELECT *, CAST(json_extract(body, '$.data.quotes') AS JSON[]) AS qs FROM hr WHERE has_data) x,
       LATERAL (SELECT unnest(generate_series(1, len(x.qs))) AS i)),
hq AS (
  SELECT *, CASE WHEN regexp_full_match(quote_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z')
     THEN CAST(floor(epoch(try_strptime(quote_ts, '%Y-%m-%dT%H:%M:%S.%gZ'))) AS BIGINT) END AS quote_epoch FROM (
    SELECT *,
      CASE WHEN json_type(q, '$.timestamp') = 'VARCHAR' THEN json_extract_string(q, '$.timestamp') END AS quote_ts,
      CASE WHEN json_type(q, '$.quote.USD.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
           THEN CAST(json_extract_string(q, '$.quote.USD.price') AS DOUBLE) END AS price
    FROM he)),
fc AS (SELECT t.feed, c.coin_id, c.slug, c.symbol, min(t.pos) AS track_pos
       FROM (SELECT feed, unnest(tracked) AS coin_id, unnest(generate_series(1, len(tracked))) AS pos FROM feeds) t
       JOIN coins c USING (coin_id) GROUP BY ALL),
bq AS (
  SELECT hq.*, fc.slug, fc.symbol FROM hq JOIN fc USING (feed, coin_id)
  WHERE hq.is_object AND (hq.error_message IS NULL OR hq.error_message = '') AND quote_epoch BETWEEN epoch(time_start) AND epoch(time_end)),
bw AS (
  SELECT *, row_number() OVER (PARTITION BY feed, time_end, quote_ts, coin_id
                               ORDER BY position DESC, request_id DESC) AS rk FROM bq),
bf AS (SELECT feed, time_end AS run_end, quote_ts AS snapshot_ts, coin_id, slug, symbol, price,
              request_id AS origin_id FROM bw WHERE rk = 1),
runs AS (SELECT feed, time_end AS run_end, count(*) AS n_requests, count(*) FILTER (WHERE is_object AND (error_message IS NULL OR error_message = '')) AS n_accepted
         FROM hr GROUP BY ALL),
nc AS (SELECT feed, run_end, count(DISTINCT coin_id) AS n_coins FROM bf GROUP BY ALL),
ps AS (SELECT feed, run_end, snapshot_ts, count(*) AS k FROM bf GROUP BY ALL),
sn AS (SELECT ps.feed, ps.run_end, count(*) AS n_snapshots, count(*) FILTER (WHERE k = n_coins) AS n_complete,
              count(*) FILTER (WHERE k = 1 AND n_coins > 1) AS n_single
       FROM ps JOIN nc USING (feed, run_end) GROUP BY ALL)
SELECT runs.feed, runs.run_end, n_requests, n_accepted, coalesce(n_snapshots, 0) AS n_snapshots,
       coalesce(n_complete, 0) AS n_complete, coalesce(n_single, 0) AS n_single
FROM runs LEFT JOIN sn USING (feed, run_end)
