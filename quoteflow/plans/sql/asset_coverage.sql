-- Usable points per feed and tracked coin in retained history, and whether every coin has one.
WITH d AS (SELECT DISTINCT ON (doc_id) * FROM history_docs),
ar AS (SELECT *, row_number() OVER (PARTITION BY feed ORDER BY inserted_at DESC, doc_id DESC) AS arr FROM d),
ot AS (SELECT *, row_number() OVER (PARTITION BY feed ORDER BY "timestamp" DESC, inserted_at DESC, doc_id DESC) AS trk
       FROM ar WHERE arr > 1),
ret AS (SELECT doc_id, feed, source, inserted_at, "timestamp", quotes FROM ar WHERE arr = 1
        UNION ALL SELECT doc_id, feed, source, inserted_at, "timestamp", quotes FROM ot WHERE trk <= 49),
e AS (SELECT *, CASE WHEN regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z')
     THEN CAST(floor(epoch(try_strptime("timestamp", '%Y-%m-%dT%H:%M:%S.%gZ'))) AS BIGINT) END AS epoch_s FROM ret),
ex AS (SELECT doc_id, feed, "timestamp", epoch_s, i, quotes[i] AS q
       FROM (SELECT *, generate_subscripts(quotes, 1) AS i FROM e WHERE epoch_s IS NOT NULL)),
lw AS (SELECT *, row_number() OVER (PARTITION BY doc_id, q.slug ORDER BY i DESC) AS lrk FROM ex),
pt AS (SELECT doc_id, feed, "timestamp", epoch_s, q.slug AS slug, q.symbol AS symbol, q.price AS price
       FROM lw WHERE lrk = 1 AND q.price IS NOT NULL AND NOT isnan(q.price)),
fc AS (SELECT DISTINCT t.feed, c.coin_id, c.slug, c.symbol
       FROM (SELECT feed, unnest(tracked) AS coin_id FROM feeds) t JOIN coins c USING (coin_id)),
m AS (SELECT feed, slug, count(price) AS n_points, avg(epoch_s) AS mean_epoch, avg(price) AS mean_price,
             regr_slope(price, epoch_s) AS k FROM pt GROUP BY feed, slug),
lt AS (SELECT feed, max(CASE WHEN regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z')
     THEN CAST(floor(epoch(try_strptime("timestamp", '%Y-%m-%dT%H:%M:%S.%gZ'))) AS BIGINT) END) AS latest_epoch FROM ret GROUP BY feed),
tm AS (SELECT fc.feed, fc.slug, coalesce(m.n_points, 0) AS n_points, m.mean_epoch, m.mean_price,
              CASE WHEN isnan(m.k) THEN NULL ELSE m.k END AS slope, lt.latest_epoch
       FROM fc LEFT JOIN m USING (feed, slug) LEFT JOIN lt USING (feed))
SELECT feed, slug, n_points, n_points > 0 AS covered,
       bool_and(n_points > 0) OVER (PARTITION BY feed) AS feed_complete
FROM tm
