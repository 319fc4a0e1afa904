-- Window counts labelled by the window's latest play: greatest timestamp, then
-- greatest (song_name, artist) by code point with nulls lowest.
WITH win AS (
  SELECT pane - i * 300000 AS window_start, song_id, "timestamp", song_name, artist
  FROM (SELECT *, "timestamp" - ((("timestamp" % 300000) + 300000) % 300000) AS pane FROM play_archive) AS p
  CROSS JOIN range(12) AS offsets(i)
), ranked AS (
  SELECT *, count(*) OVER (PARTITION BY window_start, song_id) AS play_count,
         row_number() OVER (PARTITION BY window_start, song_id
                            ORDER BY "timestamp" DESC, song_name DESC NULLS LAST, artist DESC NULLS LAST) AS rn
  FROM win
)
SELECT window_start, window_start + 3600000 AS window_end, song_id, song_name, artist, play_count
FROM ranked WHERE rn = 1
