-- Live documents stored after a live document of the same feed with a later parsed time.
WITH d AS (SELECT DISTINCT ON (doc_id) * FROM history_docs),
e AS (SELECT *, CASE WHEN regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z')
     THEN CAST(floor(epoch(try_strptime("timestamp", '%Y-%m-%dT%H:%M:%S.%gZ'))) AS BIGINT) END AS epoch_s FROM d WHERE source = 'live'),
p AS (SELECT feed, doc_id, epoch_s,
        max(epoch_s) OVER (PARTITION BY feed ORDER BY inserted_at, doc_id
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_prior_epoch
      FROM e WHERE epoch_s IS NOT NULL)
SELECT feed, doc_id, epoch_s, max_prior_epoch, max_prior_epoch - epoch_s AS lateness_s
FROM p WHERE max_prior_epoch > epoch_s
