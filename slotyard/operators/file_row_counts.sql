-- Per current landing file: lines, rows a header-skipping CSV scan gives, and a class.
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY feed_id, path ORDER BY delivered_at DESC, file_id DESC) AS rn
    FROM slot_files WHERE zone = 'landing') WHERE rn = 1),
counts AS (
  SELECT file_id, count(*) AS lines,
         count(*) FILTER (WHERE line_no > 1 AND NOT regexp_full_match(text, '[\x00-\x20]*')) AS rows
  FROM file_lines GROUP BY file_id)
SELECT c.feed_id, c.path, c.file_name AS source_file, c.file_id,
       CAST(coalesce(n.lines, 0) AS INTEGER) AS lines, CAST(coalesce(n.rows, 0) AS INTEGER) AS rows,
       CASE WHEN coalesce(n.lines, 0) = 0 THEN 'empty' WHEN coalesce(n.rows, 0) = 0 THEN 'no_rows' ELSE 'data' END AS class
FROM cur c LEFT JOIN counts n ON n.file_id = c.file_id
