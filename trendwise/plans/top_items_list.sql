-- DuckDB: each window's top five as an ordered list of (item_id, cnt).
WITH counts AS (
  SELECT item_id, CAST(floor(epoch_s / 300) AS BIGINT) + i AS e, count(*) AS cnt
  FROM behavior_log, range(1, 13) AS r(i)
  WHERE behavior = 'pv' AND item_id IS NOT NULL
  GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY e ORDER BY cnt DESC, item_id) AS row_num FROM counts
)
SELECT to_timestamp(e * 300) AS window_end,
       list({'item_id': item_id, 'cnt': cnt} ORDER BY row_num) AS top
FROM ranked WHERE row_num <= 5
GROUP BY e
