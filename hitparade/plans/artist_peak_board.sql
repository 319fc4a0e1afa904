-- For every window, each artist's best count over all windows ending at or before it, top 100.
WITH win AS (
  SELECT pane - i * 300000 AS window_start, artist
  FROM (SELECT artist, "timestamp" - ((("timestamp" % 300000) + 300000) % 300000) AS pane
        FROM play_archive WHERE artist IS NOT NULL) AS p
  CROSS JOIN range(12) AS offsets(i)
), counts AS (
  SELECT window_start, window_start + 3600000 AS window_end, artist, count(*) AS play_count
  FROM win GROUP BY ALL
), records AS (
  SELECT * FROM (
    SELECT *, max(play_count) OVER (PARTITION BY artist ORDER BY window_end
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
    FROM counts) AS r
  WHERE prev IS NULL OR play_count > prev
), best AS (
  SELECT w.window_start, w.window_end, r.artist, max(r.play_count) AS play_count
  FROM (SELECT DISTINCT window_start, window_end FROM counts) AS w JOIN records AS r ON r.window_end <= w.window_end
  GROUP BY ALL
)
SELECT * FROM (
  SELECT window_start, window_end,
         row_number() OVER (PARTITION BY window_end ORDER BY play_count DESC, artist) AS rank, artist, play_count
  FROM best) AS board
WHERE rank <= 100
