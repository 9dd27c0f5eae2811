-- DuckDB: leaderboard report of every sliding window over the accepted raw lines.
WITH split_lines AS (
  SELECT *, string_split(rtrim(value, ','), ',') AS parts FROM behavior_lines
), fields AS (
  SELECT *, len(parts) AS n,
         CASE WHEN regexp_full_match(parts[1], '[+-]?[0-9]+') THEN TRY_CAST(parts[1] AS BIGINT) END AS user_id,
         CASE WHEN regexp_full_match(parts[2], '[+-]?[0-9]+') THEN TRY_CAST(parts[2] AS BIGINT) END AS item_id,
         CASE WHEN regexp_full_match(parts[3], '[+-]?[0-9]+') THEN TRY_CAST(parts[3] AS INTEGER) END AS category_id,
         parts[4] AS behavior,
         CASE WHEN regexp_full_match(parts[5], '[+-]?[0-9]+') THEN TRY_CAST(parts[5] AS BIGINT) END AS epoch_s
  FROM split_lines
), parsed AS (
  SELECT *, CASE WHEN user_id IS NULL THEN 'user_id'
                 WHEN item_id IS NULL THEN 'item_id'
                 WHEN category_id IS NULL THEN 'category_id'
                 WHEN n < 4 THEN 'behavior'
                 WHEN epoch_s IS NULL THEN 'epoch_s' END AS reason
  FROM fields
), counts AS (
  SELECT item_id, CAST(floor(epoch_s / 300) AS BIGINT) + i AS e, count(*) AS cnt
  FROM parsed, range(1, 13) AS r(i)
  WHERE reason IS NULL AND behavior = 'pv'
  GROUP BY ALL
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY e ORDER BY cnt DESC, item_id) AS INTEGER) AS row_num
  FROM counts
)
SELECT to_timestamp(e * 300) AS window_end,
       '========' || chr(10) || '窗口结束时间：'
       || strftime(make_timestamp(e * 300 * 1000000), '%Y-%m-%d %H:%M:%S') || '.0' || chr(10)
       || string_agg('NO' || (row_num - 1) || ',商品id:' || item_id || ',商品count：' || cnt || chr(10), ''
                     ORDER BY row_num) AS report
FROM ranked WHERE row_num <= 5
GROUP BY e
