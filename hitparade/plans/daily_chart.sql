-- The 100 most played songs of each UTC day.
WITH win AS (
  SELECT pane - i * 86400000 AS window_start, song_id, "timestamp", song_name, artist
  FROM (SELECT *, "timestamp" - ((("timestamp" % 86400000) + 86400000) % 86400000) AS pane FROM play_archive) AS p
  CROSS JOIN range(1) AS offsets(i)
), labelled AS (
  SELECT *, count(*) OVER (PARTITION BY window_start, song_id) AS play_count,
         row_number() OVER (PARTITION BY window_start, song_id
                            ORDER BY "timestamp" DESC, song_name DESC NULLS LAST, artist DESC NULLS LAST) AS rn
  FROM win
), counts AS (
  SELECT window_start, window_start + 86400000 AS window_end, song_id, song_name, artist, play_count
  FROM labelled WHERE rn = 1
)
SELECT * FROM (
  SELECT window_start, window_end,
         row_number() OVER (PARTITION BY window_end ORDER BY play_count DESC, song_id) AS rank,
         song_id, song_name, artist, play_count
  FROM counts) AS ranked
WHERE rank <= 100
