-- Current '.csv' files whose first line is not the header (case and one leading U+FEFF aside).
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY feed_id, path ORDER BY delivered_at DESC, file_id DESC) AS rn
    FROM slot_files WHERE zone = 'landing') WHERE rn = 1 AND suffix(file_name, '.csv'))
SELECT c.feed_id, c.file_name AS source_file, l.text AS first_line
FROM cur c JOIN file_lines l ON l.file_id = c.file_id AND l.line_no = 1
WHERE lower(CASE WHEN starts_with(l.text, chr(65279)) THEN substr(l.text, 2) ELSE l.text END)
      <> 'id,name,address,lon,lat,elevation'
