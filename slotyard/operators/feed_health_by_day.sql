-- Per feed and calendar day: delivered share of slots, late share of slot-file deliveries, bad share of data lines.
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
  FROM status s LEFT JOIN upstream u ON u.feed_id = s.feed_id AND u.file_name = s.file_name),
cur_csv AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY feed_id, path ORDER BY delivered_at DESC, file_id DESC) AS rn
    FROM slot_files WHERE zone = 'landing') WHERE rn = 1 AND suffix(file_name, '.csv')),
lines AS (
  SELECT c.feed_id, c.file_name AS source_file, l.line_no, l.text
  FROM cur_csv c JOIN file_lines l ON l.file_id = c.file_id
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
  FROM split),
classified_lines AS (
  SELECT feed_id, CAST((CASE WHEN regexp_full_match(source_file, 'stations\.[0-9]{12}\.csv')
                   AND TRY_CAST(substr(source_file, 20, 2) AS INTEGER) % 10 = 0
              THEN try_strptime(substr(source_file, 10, 12), '%Y%m%d%H%M') AT TIME ZONE 'UTC' END) AS DATE) AS day,
         n_fields < 6 OR id IS NULL OR lon IS NULL OR lat IS NULL OR elevation IS NULL AS bad
  FROM rows),
line_days AS (
  SELECT feed_id, day, count(*) AS lines, count(*) FILTER (WHERE bad) AS bad
  FROM classified_lines WHERE day IS NOT NULL GROUP BY feed_id, day),
slot_deliveries AS (
  SELECT feed_id, delivered_at,
         CASE WHEN regexp_full_match(file_name, 'stations\.[0-9]{12}\.csv')
                   AND TRY_CAST(substr(file_name, 20, 2) AS INTEGER) % 10 = 0
              THEN try_strptime(substr(file_name, 10, 12), '%Y%m%d%H%M') AT TIME ZONE 'UTC' END AS slot_ts
  FROM slot_files WHERE zone = 'landing'),
delay_days AS (
  SELECT feed_id, CAST(slot_ts AS DATE) AS day, count(*) AS deliveries,
         count(*) FILTER (WHERE (epoch_us(delivered_at) - epoch_us(slot_ts + INTERVAL 10 MINUTE)) / 1000000.0 > 3600) AS late
  FROM slot_deliveries WHERE slot_ts IS NOT NULL GROUP BY feed_id, CAST(slot_ts AS DATE)),
cal_days AS (
  SELECT feed_id, CAST(slot_ts AS DATE) AS day, count(*) AS slots, count(*) FILTER (WHERE delivered) AS delivered
  FROM full_status GROUP BY feed_id, CAST(slot_ts AS DATE))
SELECT c.feed_id, c.day,
       CAST(c.delivered AS DOUBLE) / c.slots AS delivered_share,
       CASE WHEN d.deliveries > 0 THEN CAST(d.late AS DOUBLE) / d.deliveries END AS late_share,
       CASE WHEN l.lines > 0 THEN CAST(l.bad AS DOUBLE) / l.lines END AS bad_line_share
FROM cal_days c
LEFT JOIN delay_days d ON d.feed_id = c.feed_id AND d.day = c.day
LEFT JOIN line_days l ON l.feed_id = c.feed_id AND l.day = c.day
