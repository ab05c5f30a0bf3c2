-- Per batch request: slot status before and after the upstream backfill, the decision to run,
-- and the row count and elevation metrics of the batch's files when it ran.
WITH landing AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY feed_id, path ORDER BY delivered_at DESC, file_id DESC) AS rn
    FROM slot_files WHERE zone = 'landing') WHERE rn = 1),
upstream AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY feed_id, file_name ORDER BY delivered_at DESC, file_id DESC) AS rn
    FROM slot_files WHERE zone = 'upstream') WHERE rn = 1),
req AS (
  SELECT request_id, feed_id, allow_incomplete,
         CASE WHEN regexp_full_match(batch_date, '[0-9]{8}') AND regexp_full_match(batch_hour, '[0-9]{1,2}')
              THEN try_strptime(batch_date || lpad(batch_hour, 2, '0'), '%Y%m%d%H') END AS hour_local
  FROM batch_requests),
slots AS (
  SELECT r.request_id, r.feed_id, r.hour_local AT TIME ZONE 'UTC' AS batch_hour,
         'stations.' || strftime(r.hour_local + to_minutes(m), '%Y%m%d%H%M') || '.csv' AS file_name
  FROM req r, (SELECT unnest([0, 10, 20, 30, 40, 50]) AS m)
  WHERE r.hour_local IS NOT NULL),
status AS (
  SELECT s.*,
         EXISTS (SELECT 1 FROM landing l WHERE l.feed_id = s.feed_id AND l.file_name = s.file_name
                 AND l.byte_size > 0) AS delivered,
         (SELECT max(u.file_id) FROM upstream u WHERE u.feed_id = s.feed_id AND u.file_name = s.file_name
                 AND u.byte_size > 0) AS upstream_file_id
  FROM slots s),
counts AS (
  SELECT r.request_id, r.feed_id, r.allow_incomplete, r.hour_local AT TIME ZONE 'UTC' AS batch_hour,
         CAST(count(*) FILTER (WHERE s.delivered) AS INTEGER) AS delivered_slots,
         CAST(count(*) FILTER (WHERE NOT s.delivered AND s.upstream_file_id IS NOT NULL) AS INTEGER) AS restored_slots
  FROM req r LEFT JOIN status s ON s.request_id = r.request_id
  GROUP BY r.request_id, r.feed_id, r.allow_incomplete, r.hour_local),
decided AS (
  SELECT c.*, CAST(6 - delivered_slots - restored_slots AS INTEGER) AS missing_slots,
         6 - delivered_slots - restored_slots = 0 AS complete,
         EXISTS (SELECT 1 FROM slot_files f WHERE f.zone = 'landing' AND f.feed_id = c.feed_id)
           AND (6 - delivered_slots - restored_slots = 0 OR coalesce(allow_incomplete, false)) AS ran
  FROM counts c),
batch_files AS (
  SELECT DISTINCT s.feed_id, s.batch_hour, f.file_id
  FROM status s JOIN decided d ON d.request_id = s.request_id AND d.ran
  JOIN (SELECT feed_id, file_name, file_id FROM landing WHERE byte_size > 0) f
    ON f.feed_id = s.feed_id AND f.file_name = s.file_name
  WHERE s.delivered
  UNION
  SELECT DISTINCT s.feed_id, s.batch_hour, s.upstream_file_id
  FROM status s JOIN decided d ON d.request_id = s.request_id AND d.ran
  WHERE NOT s.delivered AND s.upstream_file_id IS NOT NULL),
lines AS (
  SELECT b.feed_id, b.batch_hour, l.text
  FROM batch_files b JOIN file_lines l ON l.file_id = b.file_id
  WHERE l.line_no > 1 AND NOT regexp_full_match(l.text, '[\x00-\x20]*')),
split AS (
  SELECT feed_id, batch_hour,
         list_transform(regexp_extract_all(text, '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1),
              lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND suffix(x, '"')
                        THEN replace(substr(x, 2, length(x) - 2), '""', '"') ELSE x END) AS v
  FROM lines),
per_batch AS (
  SELECT feed_id, batch_hour, count(*) AS row_count,
         min(e) AS min_elevation, max(e) AS max_elevation, avg(e) AS average_elevation
  FROM (SELECT feed_id, batch_hour,
               CASE WHEN regexp_full_match(v[6], '-?[0-9]+') THEN TRY_CAST(v[6] AS INTEGER) END AS e
        FROM split)
  GROUP BY feed_id, batch_hour)
SELECT d.request_id, d.feed_id, d.batch_hour, d.delivered_slots, d.restored_slots, d.missing_slots,
       d.complete, d.ran,
       CASE WHEN d.ran THEN coalesce(p.row_count, 0) END AS row_count,
       CASE WHEN d.ran THEN p.min_elevation END AS min_elevation,
       CASE WHEN d.ran THEN p.max_elevation END AS max_elevation,
       CASE WHEN d.ran THEN p.average_elevation END AS average_elevation
FROM decided d LEFT JOIN per_batch p ON p.feed_id = d.feed_id AND p.batch_hour = d.batch_hour
