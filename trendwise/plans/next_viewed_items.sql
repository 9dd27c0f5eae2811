-- DuckDB: the five items viewed most often right after each item, within half an hour.
WITH seen AS (
  SELECT DISTINCT user_id, item_id, epoch_s
  FROM behavior_log
  WHERE behavior = 'pv' AND user_id IS NOT NULL AND item_id IS NOT NULL
), steps AS (
  SELECT item_id, epoch_s,
         lead(item_id) OVER w AS next_item_id, lead(epoch_s) OVER w AS next_s
  FROM seen
  WINDOW w AS (PARTITION BY user_id ORDER BY epoch_s, item_id)
), counts AS (
  SELECT item_id, next_item_id, count(*) AS cnt
  FROM steps
  WHERE next_item_id <> item_id AND next_s - epoch_s <= 1800
  GROUP BY ALL
)
SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY cnt DESC, next_item_id) AS INTEGER) AS row_num,
       next_item_id, cnt
FROM counts
QUALIFY row_num <= 5
