-- Per batch request: the hour's slots missing from landing and whether upstream restores each.
WITH landing AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY feed_id, path ORDER BY delivered_at DESC, file_id DESC) AS rn
    FROM slot_files WHERE zone = 'landing') WHERE rn = 1),
upstream AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY feed_id, file_name ORDER BY delivered_at DESC, file_id DESC) AS rn
    FROM slot_files WHERE zone = 'upstream') WHERE rn = 1),
req AS (
  SELECT request_id, feed_id,
         try_strptime(batch_date || lpad(batch_hour, 2, '0'), '%Y%m%d%H') AS hour_local
  FROM batch_requests
  WHERE regexp_full_match(batch_date, '[0-9]{8}') AND regexp_full_match(batch_hour, '[0-9]{1,2}')),
slots AS (
  SELECT request_id, feed_id, hour_local + to_minutes(m) AS slot_local
  FROM req, (SELECT unnest([0, 10, 20, 30, 40, 50]) AS m)
  WHERE hour_local IS NOT NULL),
named AS (
  SELECT request_id, feed_id, slot_local AT TIME ZONE 'UTC' AS slot_ts,
         'stations.' || strftime(slot_local, '%Y%m%d%H%M') || '.csv' AS file_name
  FROM slots)
SELECT n.request_id, n.slot_ts, n.file_name, coalesce(u.byte_size > 0, false) AS restored
FROM named n
LEFT JOIN upstream u ON u.feed_id = n.feed_id AND u.file_name = n.file_name
WHERE NOT EXISTS (SELECT 1 FROM landing l
                  WHERE l.feed_id = n.feed_id AND l.file_name = n.file_name AND l.byte_size > 0)
