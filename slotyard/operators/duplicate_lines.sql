-- Data lines repeated within one current '.csv' file, with their number of copies.
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY feed_id, path ORDER BY delivered_at DESC, file_id DESC) AS rn
    FROM slot_files WHERE zone = 'landing') WHERE rn = 1 AND suffix(file_name, '.csv'))
SELECT c.feed_id, c.file_name AS source_file, l.text, CAST(count(*) AS INTEGER) AS copies
FROM cur c JOIN file_lines l ON l.file_id = c.file_id
WHERE l.line_no > 1 AND NOT regexp_full_match(l.text, '[\x00-\x20]*')
GROUP BY c.feed_id, c.file_name, l.text
HAVING count(*) > 1
