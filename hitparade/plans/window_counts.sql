-- Plays per (sliding hour window, song): each play lies in the 12 windows
-- starting at its five-minute pane and the 11 panes before it.
SELECT pane - i * 300000 AS window_start,
       pane - i * 300000 + 3600000 AS window_end,
       song_id,
       count(*) AS play_count
FROM (SELECT song_id, "timestamp" - ((("timestamp" % 300000) + 300000) % 300000) AS pane
      FROM play_archive) AS plays
CROSS JOIN range(12) AS offsets(i)
GROUP BY ALL
