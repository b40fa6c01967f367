-- Correlation of hourly price changes for every pair of coins with two or more common hours.
WITH t AS (SELECT DISTINCT ON (tick_id) coin_id, CAST(floor(epoch(ts) / 3600) AS BIGINT) AS h, price FROM price_ticks
           WHERE price > 0 AND NOT isnan(price) AND NOT isinf(price) AND coin_id IN (SELECT coin_id FROM coins)),
p AS (SELECT coin_id, h, avg(price) AS price FROM t GROUP BY ALL),
c AS (SELECT a.coin_id, a.h, (a.price - b.price) / b.price * 100 AS d FROM p a JOIN p b ON a.coin_id = b.coin_id AND a.h = b.h + 1)
SELECT a.coin_id AS coin_a, b.coin_id AS coin_b, count(*) AS n_hours,
       CASE WHEN max(a.d) > min(a.d) AND max(b.d) > min(b.d) THEN corr(a.d, b.d) END AS correlation
FROM c a JOIN c b ON a.h = b.h AND a.coin_id < b.coin_id GROUP BY ALL HAVING count(*) >= 2
