-- DuckDB: per item, how often and how high it ranked in the sliding-window top five.
WITH counts AS (
  SELECT item_id, CAST(floor(epoch_s / 300) AS BIGINT) + i AS e, count(*) AS cnt
  FROM behavior_log, range(1, 13) AS r(i)
  WHERE behavior = 'pv' AND item_id IS NOT NULL
  GROUP BY ALL
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY e ORDER BY cnt DESC, item_id) AS INTEGER) AS row_num
  FROM counts
)
SELECT item_id, count(*) AS windows, min(row_num) AS best_rank,
       to_timestamp(min(e) * 300) AS first_window_end, to_timestamp(max(e) * 300) AS last_window_end,
       max(cnt) AS max_cnt
FROM ranked WHERE row_num <= 5
GROUP BY item_id
