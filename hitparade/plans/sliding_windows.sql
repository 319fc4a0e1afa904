-- Every archive play once per sliding hour window that contains it.
SELECT song_id, "timestamp",
       pane - i * 300000 AS window_start,
       pane - i * 300000 + 3600000 AS window_end
FROM (SELECT song_id, "timestamp", "timestamp" - ((("timestamp" % 300000) + 300000) % 300000) AS pane
      FROM play_archive) AS plays
CROSS JOIN range(12) AS offsets(i)
