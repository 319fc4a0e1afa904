-- The 100 users with most plays in each day-long window sliding by two hours;
-- rows without a user are skipped.
WITH win AS (
  SELECT pane - i * 7200000 AS window_start, user_id
  FROM (SELECT user_id, "timestamp" - ((("timestamp" % 7200000) + 7200000) % 7200000) AS pane
        FROM play_archive WHERE user_id IS NOT NULL) AS p
  CROSS JOIN range(12) AS offsets(i)
), counts AS (
  SELECT window_start, window_start + 86400000 AS window_end, user_id, count(*) AS play_count
  FROM win GROUP BY ALL
)
SELECT * FROM (
  SELECT window_start, window_end,
         row_number() OVER (PARTITION BY window_end ORDER BY play_count DESC, user_id) AS rank,
         user_id, play_count
  FROM counts) AS ranked
WHERE rank <= 100
