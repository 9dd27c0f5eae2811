-- DuckDB: per item and sliding window, counts of pv, cart, fav and buy rows.
SELECT item_id, to_timestamp(e * 300) AS window_end,
       count(*) FILTER (WHERE behavior = 'pv') AS pv,
       count(*) FILTER (WHERE behavior = 'cart') AS cart,
       count(*) FILTER (WHERE behavior = 'fav') AS fav,
       count(*) FILTER (WHERE behavior = 'buy') AS buy
FROM (
  SELECT item_id, behavior, CAST(floor(epoch_s / 300) AS BIGINT) + i AS e
  FROM behavior_log, range(1, 13) AS r(i)
  WHERE behavior IN ('pv', 'cart', 'fav', 'buy') AND item_id IS NOT NULL
)
GROUP BY item_id, e
