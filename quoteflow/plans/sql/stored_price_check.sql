-- Stored prices beside the feed's latest tick of that coin at or before their time.
WITH d AS (SELECT DISTINCT ON (doc_id) * FROM history_docs),
e AS (SELECT *, CASE WHEN regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z')
     THEN CAST(floor(epoch(try_strptime("timestamp", '%Y-%m-%dT%H:%M:%S.%gZ'))) AS BIGINT) END AS epoch_s FROM d),
ex AS (SELECT doc_id, feed, epoch_s, i, quotes[i] AS q
       FROM (SELECT *, generate_subscripts(quotes, 1) AS i FROM e WHERE epoch_s IS NOT NULL)),
lw AS (SELECT *, row_number() OVER (PARTITION BY doc_id, q.slug ORDER BY i DESC) AS rn FROM ex),
s AS (SELECT doc_id, feed, q.slug AS slug, epoch_s, q.price AS price, to_timestamp(epoch_s) AS at
      FROM lw WHERE rn = 1 AND q.price IS NOT NULL AND NOT isnan(q.price)),
c AS (SELECT s.*, m.coin_id FROM s LEFT JOIN (SELECT slug, min(coin_id) AS coin_id FROM coins GROUP BY slug) m USING (slug)),
t AS (SELECT feed, coin_id, ts, max(tick_id) AS tick_id, arg_max(price, tick_id) AS tick_price FROM price_ticks
      WHERE price IS NOT NULL AND NOT isnan(price) GROUP BY feed, coin_id, ts)
SELECT c.doc_id, c.feed, c.slug, c.epoch_s, c.price, t.tick_id, t.tick_price, epoch_us(c.at - t.ts) / 1e6 AS tick_age_s,
       CASE WHEN t.tick_price <> 0 THEN (c.price - t.tick_price) / t.tick_price * 100 END AS diff_pct
FROM c ASOF LEFT JOIN t ON c.feed = t.feed AND c.coin_id = t.coin_id AND c.at >= t.ts
