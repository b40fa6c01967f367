-- Accepted live polls as rows of the feed's tracked coins among the first ten entries.
WITH l AS (
  SELECT *, coalesce(json_valid(body) AND json_type(body) = 'OBJECT', false) AS is_object
  FROM (SELECT DISTINCT ON (response_id) * FROM listing_responses)),
lp AS (
  SELECT *,
    CASE WHEN is_object AND json_type(body, '$.status.timestamp') = 'VARCHAR'
         THEN json_extract_string(body, '$.status.timestamp') END AS snapshot_ts,
    CASE WHEN is_object AND json_type(body, '$.status.error_message') = 'VARCHAR'
         THEN json_extract_string(body, '$.status.error_message') END AS error_message,
    is_object AND coalesce(json_type(body, '$.data') = 'ARRAY', false) AS has_data
  FROM l),
lr AS (
  SELECT *, CASE WHEN body IS NULL THEN 'no_body' WHEN NOT is_object THEN 'not_json'
                 WHEN error_message IS NOT NULL AND error_message <> '' THEN 'provider_error'
                 WHEN NOT has_data THEN 'no_data' END AS reason
  FROM lp),
le AS (
  SELECT response_id, feed, snapshot_ts, error_message, reason, i AS position, ents[i] AS e
  FROM (SELECT *, CAST(json_extract(body, '$.data') AS JSON[]) AS ents FROM lr WHERE has_data) x,
       LATERAL (SELECT unnest(generate_series(1, len(x.ents))) AS i)),
lq AS (
  SELECT *,
    CASE WHEN json_type(e, '$.id') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract_string(e, '$.id') AS BIGINT) END
      AS coin_id,
    CASE WHEN json_type(e, '$.quote.USD.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
         THEN CAST(json_extract_string(e, '$.quote.USD.price') AS DOUBLE) END AS price
  FROM le),
fc AS (SELECT t.feed, c.coin_id, c.slug, c.symbol, min(t.pos) AS track_pos
       FROM (SELECT feed, unnest(tracked) AS coin_id, unnest(generate_series(1, len(tracked))) AS pos FROM feeds) t
       JOIN coins c USING (coin_id) GROUP BY ALL),
la AS (SELECT * FROM lr WHERE is_object AND snapshot_ts IS NOT NULL
                      AND (error_message IS NULL OR error_message = '')),
lk AS (
  SELECT lq.response_id, lq.coin_id, fc.slug, fc.symbol, lq.price,
         row_number() OVER (PARTITION BY lq.response_id, lq.coin_id ORDER BY lq.position DESC) AS rk
  FROM lq JOIN la USING (response_id) JOIN fc ON fc.feed = la.feed AND fc.coin_id = lq.coin_id
  WHERE lq.position <= 10),
live AS (
  SELECT la.response_id, la.feed, la.snapshot_ts, lk.coin_id, lk.slug, lk.symbol, lk.price
  FROM la LEFT JOIN lk ON lk.response_id = la.response_id AND lk.rk = 1)
SELECT * FROM live
