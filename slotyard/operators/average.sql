-- Mean elevation over all station rows.
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY feed_id, path ORDER BY delivered_at DESC, file_id DESC) AS rn
    FROM slot_files WHERE zone = 'landing') WHERE rn = 1 AND suffix(file_name, '.csv')),
lines AS (
  SELECT c.feed_id, c.file_name AS source_file, l.line_no, l.text
  FROM cur c JOIN file_lines l ON l.file_id = c.file_id
  WHERE l.line_no > 1 AND NOT regexp_full_match(l.text, '[\x00-\x20]*')),
split AS (
  SELECT *, list_transform(regexp_extract_all(text, '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1),
              lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND suffix(x, '"')
                        THEN replace(substr(x, 2, length(x) - 2), '""', '"') ELSE x END) AS v
  FROM lines),
rows AS (
  SELECT feed_id, source_file, line_no, text, len(v) AS n_fields,
         CASE WHEN regexp_full_match(v[1], '-?[0-9]+') THEN TRY_CAST(v[1] AS INTEGER) END AS id,
         nullif(v[2], '') AS name,
         nullif(v[3], '') AS address,
         CASE WHEN regexp_full_match(v[4], '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(v[4] AS DOUBLE) END AS lon,
         CASE WHEN regexp_full_match(v[5], '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(v[5] AS DOUBLE) END AS lat,
         CASE WHEN regexp_full_match(v[6], '-?[0-9]+') THEN TRY_CAST(v[6] AS INTEGER) END AS elevation
  FROM split)
SELECT avg(elevation) AS average_elevation FROM rows
