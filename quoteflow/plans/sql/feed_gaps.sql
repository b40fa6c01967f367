-- Consecutive accepted listing times of a feed more than 450 s apart, with missed polls.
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
t AS (SELECT DISTINCT feed, CASE WHEN regexp_full_match(snapshot_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z')
     THEN CAST(floor(epoch(try_strptime(snapshot_ts, '%Y-%m-%dT%H:%M:%S.%gZ'))) AS BIGINT) END AS t FROM lr WHERE reason IS NULL),
p AS (SELECT feed, t, lag(t) OVER (PARTITION BY feed ORDER BY t) AS prev FROM t WHERE t IS NOT NULL)
SELECT feed, to_timestamp(prev) AS gap_start, to_timestamp(t) AS gap_end, t - prev AS gap_s,
       CAST(floor((t - prev) / 300.0 + 0.5) AS BIGINT) - 1 AS missed_polls
FROM p WHERE t - prev > 450
