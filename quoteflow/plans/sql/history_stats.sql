-- Per feed: document counts by source, distinct and unparseable times, time range, cap reached.
WITH d AS (SELECT DISTINCT ON (doc_id) * FROM history_docs),
e AS (SELECT *, CASE WHEN regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z')
     THEN CAST(floor(epoch(try_strptime("timestamp", '%Y-%m-%dT%H:%M:%S.%gZ'))) AS BIGINT) END AS epoch_s FROM d)
SELECT feed, count(*) AS n_docs, count(*) FILTER (WHERE source = 'backfill') AS n_backfill,
  count(*) FILTER (WHERE source = 'live') AS n_live, count(DISTINCT epoch_s) AS n_times,
  count(*) FILTER (WHERE epoch_s IS NULL) AS n_bad_times, min(epoch_s) AS first_epoch,
  max(epoch_s) AS latest_epoch, count(*) >= 50 AS at_cap
FROM e GROUP BY feed
