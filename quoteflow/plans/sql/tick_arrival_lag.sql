-- Per feed and coin: ticks, late share (over 60 s), worst lag and out-of-order arrivals.
WITH t AS (SELECT DISTINCT ON (tick_id) * FROM price_ticks),
l AS (SELECT *, (epoch_us(received_at) - epoch_us(ts)) / 1e6 AS lag_s,
        max(ts) OVER (PARTITION BY feed, coin_id ORDER BY tick_id
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_ts
      FROM t)
SELECT feed, coin_id, count(*) AS n_ticks, count(*) FILTER (WHERE lag_s > 60) AS n_late,
  count(*) FILTER (WHERE lag_s > 60) / count(*) AS late_share, max(lag_s) AS max_lag_s,
  count(*) FILTER (WHERE ts < prior_ts) AS n_out_of_order
FROM l GROUP BY feed, coin_id
