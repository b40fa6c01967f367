-- Per feed and tracked coin: accepted polls listing it in the top ten, beyond, or not at all.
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
polls AS (SELECT feed, count(*) AS n_polls FROM lr WHERE reason IS NULL GROUP BY feed),
best AS (SELECT lq.feed, lq.coin_id, lq.response_id, min(position) AS b
         FROM lq WHERE reason IS NULL GROUP BY ALL),
agg AS (SELECT feed, coin_id, count(*) FILTER (WHERE b <= 10) AS n_listed, count(*) FILTER (WHERE b > 10) AS n_beyond
        FROM best GROUP BY ALL)
SELECT fc.feed, fc.coin_id, coalesce(n_polls, 0) AS n_polls, coalesce(n_listed, 0) AS n_listed,
       coalesce(n_beyond, 0) AS n_beyond,
       coalesce(n_polls, 0) - coalesce(n_listed, 0) - coalesce(n_beyond, 0) AS n_absent,
       CAST(coalesce(n_listed, 0) AS DOUBLE) / nullif(n_polls, 0) AS listed_share
FROM fc LEFT JOIN polls USING (feed) LEFT JOIN agg USING (feed, coin_id)
