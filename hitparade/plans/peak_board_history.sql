-- Brute force board history: for every window W, every song's best count over
-- all windows ending at or before W (earliest window on ties), top 100.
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
), records AS (
  SELECT * FROM (
    SELECT *, max(play_count) OVER (PARTITION BY song_id ORDER BY window_end
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
    FROM counts) AS r
  WHERE prev IS NULL OR play_count > prev
), wins AS (SELECT DISTINCT window_start, window_end FROM counts),
best AS (
  SELECT w.window_start AS w_start, w.window_end AS w_end, r.song_id, r.song_name, r.artist, r.play_count,
         row_number() OVER (PARTITION BY w.window_end, r.song_id ORDER BY r.play_count DESC) AS pick
  FROM wins AS w JOIN records AS r ON r.window_end <= w.window_end
)
SELECT * FROM (
  SELECT w_start AS window_start, w_end AS window_end,
         row_number() OVER (PARTITION BY w_end ORDER BY play_count DESC, song_id) AS rank,
         song_id, song_name, artist, play_count
  FROM best WHERE pick = 1) AS board
WHERE rank <= 100
