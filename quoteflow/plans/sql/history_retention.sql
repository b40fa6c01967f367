-- Documents each feed keeps: the newest arrival plus the 49 others with the greatest time text.
WITH d AS (SELECT DISTINCT ON (doc_id) * FROM history_docs),
ar AS (SELECT *, row_number() OVER (PARTITION BY feed ORDER BY inserted_at DESC, doc_id DESC) AS arr FROM d),
ot AS (SELECT *, row_number() OVER (PARTITION BY feed ORDER BY "timestamp" DESC, inserted_at DESC, doc_id DESC) AS trk
       FROM ar WHERE arr > 1),
ret AS (SELECT doc_id, feed, source, inserted_at, "timestamp", quotes FROM ar WHERE arr = 1
        UNION ALL SELECT doc_id, feed, source, inserted_at, "timestamp", quotes FROM ot WHERE trk <= 49)
SELECT feed, doc_id, "timestamp", inserted_at FROM ret
