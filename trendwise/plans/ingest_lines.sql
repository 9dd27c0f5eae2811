-- DuckDB: accepted raw lines as typed events.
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
)
SELECT file_name, line_no, user_id, item_id, category_id, behavior, epoch_s, to_timestamp(epoch_s) AS event_time
FROM parsed WHERE reason IS NULL
