-- Each feed's last two documents by arrival, as previous and latest.
WITH d AS (SELECT DISTINCT ON (doc_id) * FROM history_docs),
r AS (SELECT *, row_number() OVER (PARTITION BY feed ORDER BY inserted_at DESC, doc_id DESC) AS rk FROM d)
SELECT feed, CASE WHEN rk = 1 THEN 'latest' ELSE 'previous' END AS slot, doc_id, "timestamp",
       CAST(len(quotes) AS INTEGER) AS n_quotes
FROM r WHERE rk <= 2
