-- One row per quote of every backfill body holding a data.quotes array.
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
  SELECT request_id, feed, coin_id, time_start, time_end, reason, i AS position, qs[i] AS q
  FROM (SELECT *, CAST(json_extract(body, '$.data.quotes') AS JSON[]) AS qs FROM hr WHERE has_data) x,
       LATERAL (SELECT unnest(generate_series(1, len(x.qs))) AS i)),
hq AS (
  SELECT *, CASE WHEN regexp_full_match(quote_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z')
     THEN CAST(floor(epoch(try_strptime(quote_ts, '%Y-%m-%dT%H:%M:%S.%gZ'))) AS BIGINT) END AS quote_epoch FROM (
    SELECT *,
      CASE WHEN json_type(q, '$.timestamp') = 'VARCHAR' THEN json_extract_string(q, '$.timestamp') END AS quote_ts,
      CASE WHEN json_type(q, '$.quote.USD.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
           THEN CAST(json_extract_string(q, '$.quote.USD.price') AS DOUBLE) END AS price
    FROM he))
SELECT request_id, feed, coin_id, CAST(position AS INTEGER) AS position, quote_ts, quote_epoch, price,
       quote_epoch BETWEEN epoch(time_start) AND epoch(time_end) AS in_window
FROM hq
