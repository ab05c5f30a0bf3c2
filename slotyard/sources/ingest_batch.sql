-- What the raw zone holds after ingesting: each landing path's latest delivery that has lines.
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY feed_id, path ORDER BY delivered_at DESC, file_id DESC) AS rn
    FROM slot_files WHERE zone = 'landing') WHERE rn = 1)
SELECT c.feed_id, c.path, c.file_name AS source_file, c.file_id, CAST(count(*) AS INTEGER) AS line_count, c.byte_size
FROM cur c JOIN file_lines l ON l.file_id = c.file_id
GROUP BY c.feed_id, c.path, c.file_name, c.file_id, c.byte_size
