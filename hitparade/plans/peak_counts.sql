-- Each song's highest window count; the earliest window reaching it gives labels and bounds.
WITH win AS (
  SELECT pane - i * 300000 AS window_start, song_id, "timestamp", song_name, artist
  FROM (SELECT *, "timestamp" - ((("timestamp" % 300000) + 300000) % 300000) AS pane FROM play_archive) AS p
  CROSS JOIN range(12) AS offsets(i)
), labelled AS (
  SELECT *, count(*) OVER (PARTITION BY window_start, song_id) AS play_count,
         row_number() OVER (PARTITION BY window_start, song_id
                            ORDER BY "timestamp" DESC, song_name DESC NULLS LAST, artist DESC NULLS LAST) AS rn
  FROM win
), counts AS (
  SELECT window_start, window_start + 3600000 AS window_end, song_id, song_name, artist, play_count
  FROM labelled WHERE rn = 1
)
SELECT song_id, song_name, artist, play_count, window_start, window_end FROM (
  SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY play_count DESC, window_end) AS rn
  FROM counts) AS ranked
WHERE rn = 1
