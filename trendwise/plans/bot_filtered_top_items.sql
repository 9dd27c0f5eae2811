-- DuckDB: top five items per sliding window after removing views of users with more than 30 views in that window.
WITH v AS (
  SELECT user_id, item_id, CAST(floor(epoch_s / 300) AS BIGINT) + i AS e
  FROM behavior_log, range(1, 13) AS r(i)
  WHERE behavior = 'pv'
), bots AS (
  SELECT user_id, e FROM v WHERE user_id IS NOT NULL GROUP BY ALL HAVING count(*) > 30
), counts AS (
  SELECT v.item_id, v.e, count(*) AS total,
         count(*) FILTER (WHERE b.user_id IS NOT NULL) AS bot_views
  FROM v LEFT JOIN bots b ON b.user_id = v.user_id AND b.e = v.e
  WHERE v.item_id IS NOT NULL
  GROUP BY ALL
), ranked AS (
  SELECT *, total - bot_views AS cnt,
         CAST(row_number() OVER (PARTITION BY e ORDER BY total - bot_views DESC, item_id) AS INTEGER) AS row_num
  FROM counts WHERE total - bot_views > 0
)
SELECT to_timestamp(e * 300) AS window_end, row_num, item_id, cnt, bot_views FROM ranked WHERE row_num <= 5
