-- Missing slots and whether the latest upstream copy (non-empty) restores them.
WITH landing AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY feed_id, path ORDER BY delivered_at DESC, file_id DESC) AS rn,
           count(*) OVER (PARTITION BY feed_id, path) AS deliveries
    FROM slot_files WHERE zone = 'landing') WHERE rn = 1),
upstream AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY feed_id, file_name ORDER BY delivered_at DESC, file_id DESC) AS rn
    FROM slot_files WHERE zone = 'upstream') WHERE rn = 1),
cal AS (
  SELECT feed_id, unnest(range(
           greatest(active_from, TIMESTAMPTZ '2030-03-11 00:00:00+00'),
           least(coalesce(active_until, TIMESTAMPTZ '2030-03-14 00:00:00+00'), TIMESTAMPTZ '2030-03-14 00:00:00+00'),
           INTERVAL 10 MINUTE)) AS slot_ts
  FROM feeds),
cal_named AS (
  SELECT feed_id, slot_ts, date_trunc('hour', slot_ts AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS batch_hour,
         'stations.' || strftime(slot_ts AT TIME ZONE 'UTC', '%Y%m%d%H%M') || '.csv' AS file_name
  FROM cal),
status AS (
  SELECT c.feed_id, c.slot_ts, c.batch_hour, c.file_name,
         coalesce(bool_or(l.byte_size > 0), false) AS delivered,
         count(l.file_id) > 0 AS has_file,
         coalesce(bool_or(epoch_us(l.delivered_at) - epoch_us(c.slot_ts + INTERVAL 10 MINUTE) > 3600000000), false) AS late,
         coalesce(bool_or(l.deliveries > 1), false) AS redelivered
  FROM cal_named c LEFT JOIN landing l ON l.feed_id = c.feed_id AND l.file_name = c.file_name
  GROUP BY ALL),
full_status AS (
  SELECT s.*, NOT s.delivered AND coalesce(u.byte_size > 0, false) AS restored,
         CASE WHEN NOT s.delivered AND u.byte_size > 0 THEN u.file_id END AS upstream_file_id
  FROM status s LEFT JOIN upstream u ON u.feed_id = s.feed_id AND u.file_name = s.file_name)
SELECT feed_id, slot_ts, restored, upstream_file_id FROM full_status WHERE NOT delivered
