-- Changes between successive boards of board_history, the rows of peak_board_history.sql.
SELECT coalesce(n.window_start, o.next_start) AS window_start, coalesce(n.window_end, o.next_end) AS window_end,
       CASE WHEN n.play_count IS NULL THEN o.song_id ELSE n.song_id END AS song_id,
       CASE WHEN o.play_count IS NULL THEN 'entered' WHEN n.play_count IS NULL THEN 'left' ELSE 'raised' END AS change,
       CASE WHEN n.play_count IS NULL THEN o.song_name ELSE n.song_name END AS song_name,
       CASE WHEN n.play_count IS NULL THEN o.artist ELSE n.artist END AS artist,
       coalesce(n.play_count, o.play_count) AS play_count, o.play_count AS previous_count
FROM board_history AS n FULL JOIN (
  SELECT b.*, w.next_start, w.next_end
  FROM board_history AS b JOIN (
    SELECT window_end, lead(window_start) OVER (ORDER BY window_end) AS next_start,
           lead(window_end) OVER (ORDER BY window_end) AS next_end
    FROM (SELECT DISTINCT window_start, window_end FROM board_history)) AS w USING (window_end)
  WHERE next_end IS NOT NULL) AS o
ON n.window_end = o.next_end AND n.song_id = o.song_id
WHERE n.play_count IS DISTINCT FROM o.play_count
