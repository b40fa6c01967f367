-- Training rows of usable history ticks: [epoch seconds] as features, price as label.
WITH d AS (SELECT DISTINCT ON (doc_id) * FROM history_docs),
e AS (SELECT *, CASE WHEN regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z')
     THEN CAST(floor(epoch(try_strptime("timestamp", '%Y-%m-%dT%H:%M:%S.%gZ'))) AS BIGINT) END AS epoch_s FROM d),
ex AS (SELECT doc_id, feed, "timestamp", epoch_s, i, quotes[i] AS q
       FROM (SELECT *, generate_subscripts(quotes, 1) AS i FROM e WHERE epoch_s IS NOT NULL)),
lw AS (SELECT *, row_number() OVER (PARTITION BY doc_id, q.slug ORDER BY i DESC) AS lrk FROM ex),
pt AS (SELECT doc_id, feed, "timestamp", epoch_s, q.slug AS slug, q.symbol AS symbol, q.price AS price
       FROM lw WHERE lrk = 1 AND q.price IS NOT NULL AND NOT isnan(q.price))
SELECT doc_id, feed, slug, [CAST(epoch_s AS DOUBLE)] AS features, price AS label FROM pt
