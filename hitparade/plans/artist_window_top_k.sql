-- The 100 most played artists of each sliding hour window; rows without an artist are skipped.
WITH win AS (
  SELECT pane - i * 300000 AS window_start, artist
  FROM (SELECT artist, "timestamp" - ((("timestamp" % 300000) + 300000) % 300000) AS pane
        FROM play_archive WHERE artist IS NOT NULL) AS p
  CROSS JOIN range(12) AS offsets(i)
), counts AS (
  SELECT window_start, window_start + 3600000 AS window_end, artist, count(*) AS play_count
  FROM win GROUP BY ALL
)
SELECT * FROM (
  SELECT window_start, window_end,
         row_number() OVER (PARTITION BY window_end ORDER BY play_count DESC, artist) AS rank,
         artist, play_count
  FROM counts) AS ranked
WHERE rank <= 100
