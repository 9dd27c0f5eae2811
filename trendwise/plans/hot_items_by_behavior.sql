-- DuckDB: top five items per sliding window for each of pv, cart, fav and buy.
WITH counts AS (
  SELECT behavior, item_id, CAST(floor(epoch_s / 300) AS BIGINT) + i AS e, count(*) AS cnt
  FROM behavior_log, range(1, 13) AS r(i)
  WHERE behavior IN ('pv', 'cart', 'fav', 'buy') AND item_id IS NOT NULL
  GROUP BY ALL
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY behavior, e ORDER BY cnt DESC, item_id) AS INTEGER) AS row_num
  FROM counts
)
SELECT behavior, to_timestamp(e * 300) AS window_end, row_num, item_id, cnt FROM ranked WHERE row_num <= 5
