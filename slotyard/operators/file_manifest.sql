-- The files in each landing folder now, with their current delivery.
SELECT feed_id, path, file_name AS source_file, file_id, byte_size AS length, delivered_at
FROM (SELECT *, row_number() OVER (PARTITION BY feed_id, path ORDER BY delivered_at DESC, file_id DESC) AS rn
      FROM slot_files WHERE zone = 'landing')
WHERE rn = 1
