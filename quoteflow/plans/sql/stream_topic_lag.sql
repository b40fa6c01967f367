-- Delay between a message's append time and its delivery, per feed and batch.
WITH m AS (SELECT DISTINCT ON (topic, "partition", "offset") CAST(key AS VARCHAR) AS feed, batch_id, delivered_at,
                  (epoch_us(delivered_at) - epoch_us("timestamp")) / 1e6 AS lag FROM delivered_messages)
SELECT feed, batch_id, max(delivered_at) AS delivered_at, count(*) AS n_messages,
       min(lag) AS min_lag_s, avg(lag) AS mean_lag_s, max(lag) AS max_lag_s FROM m GROUP BY ALL
