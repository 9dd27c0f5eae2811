-- DuckDB: each window's top five rendered as the leaderboard text.
WITH counts AS (
  SELECT item_id, CAST(floor(epoch_s / 300) AS BIGINT) + i AS e, count(*) AS cnt
  FROM behavior_log, range(1, 13) AS r(i)
  WHERE behavior = 'pv' AND item_id IS NOT NULL
  GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY e ORDER BY cnt DESC, item_id) AS row_num FROM counts
)
SELECT to_timestamp(e * 300) AS window_end,
       '========' || chr(10) || '窗口结束时间：'
       || strftime(make_timestamp(e * 300 * 1000000), '%Y-%m-%d %H:%M:%S') || '.0' || chr(10)
       || string_agg('NO' || (row_num - 1) || ',商品id:' || item_id || ',商品count：' || cnt || chr(10), ''
                     ORDER BY row_num) AS report
FROM ranked WHERE row_num <= 5
GROUP BY e
