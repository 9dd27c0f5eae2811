-- DuckDB: rows of behavior_log occurring more than once, with their number of copies.
SELECT user_id, item_id, category_id, behavior, epoch_s, count(*) AS copies
FROM behavior_log GROUP BY ALL HAVING count(*) > 1
