-- DuckDB: viewers of each item, and how many of them carted or bought it after first seeing it.
WITH seen AS (
  SELECT item_id, user_id, min(epoch_s) AS first_view
  FROM behavior_log
  WHERE behavior = 'pv' AND user_id IS NOT NULL AND item_id IS NOT NULL
  GROUP BY ALL
), later AS (
  SELECT DISTINCT s.item_id, s.user_id, e.behavior
  FROM seen s JOIN behavior_log e ON e.item_id = s.item_id AND e.user_id = s.user_id AND e.epoch_s >= s.first_view
  WHERE e.behavior IN ('cart', 'buy')
)
SELECT s.item_id, count(*) AS viewers, count(c.user_id) AS carted, count(b.user_id) AS bought,
       count(b.user_id) / count(*) AS conversion
FROM seen s
LEFT JOIN later c ON c.item_id = s.item_id AND c.user_id = s.user_id AND c.behavior = 'cart'
LEFT JOIN later b ON b.item_id = s.item_id AND b.user_id = s.user_id AND b.behavior = 'buy'
GROUP BY s.item_id
