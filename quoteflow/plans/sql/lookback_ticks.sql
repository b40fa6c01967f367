-- Distinct ticks whose event time lies in the 245 minutes up to 2024-05-20T12:00:00Z, inclusive.
SELECT DISTINCT tick_id, feed, coin_id, ts, price FROM price_ticks
WHERE ts BETWEEN TIMESTAMPTZ '2024-05-20 12:00:00+00' - INTERVAL 245 MINUTE
             AND TIMESTAMPTZ '2024-05-20 12:00:00+00'
