-- Per listed coin: entries whose slug, symbol or name is absent or differs from the dimension.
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
s AS (SELECT coin_id,
        CASE WHEN json_type(e, '$.slug') = 'VARCHAR' THEN json_extract_string(e, '$.slug') END AS s_slug,
        CASE WHEN json_type(e, '$.symbol') = 'VARCHAR' THEN json_extract_string(e, '$.symbol') END AS s_symbol,
        CASE WHEN json_type(e, '$.name') = 'VARCHAR' THEN json_extract_string(e, '$.name') END AS s_name
      FROM lq)
SELECT s.coin_id, count(*) AS n_entries,
  count(*) FILTER (WHERE s_slug IS DISTINCT FROM c.slug) AS n_slug_diff,
  count(*) FILTER (WHERE s_symbol IS DISTINCT FROM c.symbol) AS n_symbol_diff,
  count(*) FILTER (WHERE s_name IS DISTINCT FROM c.name) AS n_name_diff,
  count(DISTINCT s_name) AS distinct_names
FROM s JOIN coins c USING (coin_id) GROUP BY s.coin_id
