-- Stored peaks merged with the archive's (a new peak replaces a stored one only
-- when strictly greater), then the top 100.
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
), peaks AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY play_count DESC, window_end) AS rn
    FROM counts) AS ranked
  WHERE rn = 1
), merged AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY play_count DESC, is_new) AS pick
    FROM (SELECT song_id, song_name, artist, play_count, window_start, window_end, 0 AS is_new FROM peak_state
          UNION ALL
          SELECT song_id, song_name, artist, play_count, window_start, window_end, 1 AS is_new FROM peaks) AS both_sides
  ) AS picked
  WHERE pick = 1
)
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY play_count DESC, song_id) AS rank,
         song_id, song_name, artist, play_count, window_start, window_end
  FROM merged) AS top
WHERE rank <= 100
