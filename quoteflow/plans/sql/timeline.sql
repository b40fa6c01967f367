-- Distinct parsed times of each feed's retained documents, numbered with null first.
WITH d AS (SELECT DISTINCT ON (doc_id) * FROM history_docs),
ar AS (SELECT *, row_number() OVER (PARTITION BY feed ORDER BY inserted_at DESC, doc_id DESC) AS arr FROM d),
ot AS (SELECT *, row_number() OVER (PARTITION BY feed ORDER BY "timestamp" DESC, inserted_at DESC, doc_id DESC) AS trk
       FROM ar WHERE arr > 1),
ret AS (SELECT doc_id, feed, source, inserted_at, "timestamp", quotes FROM ar WHERE arr = 1
        UNION ALL SELECT doc_id, feed, source, inserted_at, "timestamp", quotes FROM ot WHERE trk <= 49),
g AS (SELECT feed, CASE WHEN regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z')
     THEN CAST(floor(epoch(try_strptime("timestamp", '%Y-%m-%dT%H:%M:%S.%gZ'))) AS BIGINT) END AS epoch_s, count(*) AS n_docs FROM ret GROUP BY ALL)
SELECT feed, epoch_s, row_number() OVER (PARTITION BY feed ORDER BY epoch_s NULLS FIRST) AS position, n_docs FROM g
