-- Per feed: distinct landing paths, and whether the batch may start.
SELECT f.feed_id, coalesce(c.n, 0) AS file_count, coalesce(c.n, 0) > 0 AS ready
FROM feeds f
LEFT JOIN (SELECT feed_id, count(DISTINCT path) AS n FROM slot_files WHERE zone = 'landing' GROUP BY feed_id) c
  ON c.feed_id = f.feed_id
