-- Resampled prices of tracked coins in the steps that a feed's history misses between its first and last.
WITH d AS (SELECT DISTINCT ON (doc_id) * FROM history_docs),
k AS (SELECT DISTINCT feed, CAST(floor(epoch(try_strptime("timestamp", '%Y-%m-%dT%H:%M:%S.%gZ')) / 300) AS BIGINT) AS b FROM d
      WHERE regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z')),
r AS (SELECT feed, coin_id, CAST(floor(epoch(ts) / 300) AS BIGINT) AS b, arg_max(price, (ts, tick_id)) AS price
      FROM price_ticks WHERE price IS NOT NULL AND NOT isnan(price) GROUP BY ALL),
f AS (SELECT DISTINCT feed, unnest(tracked) AS coin_id FROM feeds)
SELECT r.feed, strftime(to_timestamp(b * 300), '%Y-%m-%dT%H:%M:%S.%gZ') AS snapshot_ts, r.coin_id, c.slug, c.symbol, r.price
FROM r JOIN f USING (feed, coin_id) JOIN coins c USING (coin_id)
JOIN (SELECT feed, min(b) AS lo, max(b) AS hi FROM k GROUP BY feed) USING (feed)
WHERE b > lo AND b < hi AND NOT EXISTS (SELECT 1 FROM k WHERE k.feed = r.feed AND k.b = r.b)
