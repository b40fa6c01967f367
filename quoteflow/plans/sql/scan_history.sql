-- Each document under its feed's tracked coins: the later quote entry per slug, or nulls.
WITH d AS (SELECT DISTINCT ON (doc_id) * FROM history_docs),
fc AS (SELECT DISTINCT t.feed, c.coin_id, c.slug, c.symbol
       FROM (SELECT feed, unnest(tracked) AS coin_id FROM feeds) t JOIN coins c USING (coin_id)),
ex AS (SELECT doc_id, i, quotes[i] AS q FROM (SELECT doc_id, quotes, generate_subscripts(quotes, 1) AS i FROM d)),
lw AS (SELECT doc_id, q.slug AS slug, q.symbol AS symbol, q.price AS price,
              row_number() OVER (PARTITION BY doc_id, q.slug ORDER BY i DESC) AS lrk FROM ex)
SELECT d.doc_id, d.feed, d."timestamp", fc.slug, lw.symbol, lw.price
FROM d JOIN fc ON d.feed = fc.feed
LEFT JOIN lw ON lw.doc_id = d.doc_id AND lw.slug = fc.slug AND lw.lrk = 1
