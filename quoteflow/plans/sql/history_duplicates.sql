-- Time texts a feed stores under two or more documents, with source count and agreement.
WITH d AS (SELECT DISTINCT ON (doc_id) * FROM history_docs),
c AS (SELECT *, list_sort(list_distinct(list_transform(quotes, lambda q: {'slug': q.slug, 'price': q.price}))) AS content
      FROM d)
SELECT feed, "timestamp", count(*) AS n_docs, count(DISTINCT source) AS n_sources,
  min(content) IS NOT DISTINCT FROM max(content) AS same_content
FROM c GROUP BY feed, "timestamp" HAVING count(*) >= 2
