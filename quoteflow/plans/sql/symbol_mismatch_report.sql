-- Tick symbols against the coin dimension per feed and coin.
WITH t AS (SELECT DISTINCT ON (tick_id) * FROM price_ticks),
j AS (SELECT t.feed, t.coin_id, t.symbol AS s, c.symbol AS d, c.coin_id IS NOT NULL AS known
      FROM t LEFT JOIN coins c USING (coin_id))
SELECT feed, coin_id, bool_or(known) AS known, count(*) AS n_ticks,
  count(*) FILTER (WHERE s IS NULL) AS n_null_symbol,
  count(*) FILTER (WHERE known AND s = d) AS n_exact,
  count(*) FILTER (WHERE known AND s <> d
    AND upper(regexp_replace(s, '^\s+|\s+$', '', 'g')) = upper(regexp_replace(d, '^\s+|\s+$', '', 'g')))
    AS n_case_or_space,
  count(*) FILTER (WHERE s IS NOT NULL AND (NOT known
    OR upper(regexp_replace(s, '^\s+|\s+$', '', 'g')) <> upper(regexp_replace(d, '^\s+|\s+$', '', 'g'))))
    AS n_mismatch
FROM j GROUP BY feed, coin_id
