-- History documents deduplicated by document id.
SELECT DISTINCT ON (doc_id) doc_id, feed, source, inserted_at, "timestamp", CAST(len(quotes) AS INTEGER) AS n_quotes
FROM history_docs
