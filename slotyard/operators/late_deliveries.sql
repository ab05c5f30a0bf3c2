-- Landing deliveries of slot files that arrived more than 3600 seconds after their slot ended.
WITH slots AS (
  SELECT file_id, feed_id, file_name, delivered_at,
         CASE WHEN regexp_full_match(file_name, 'stations\.[0-9]{12}\.csv')
                   AND TRY_CAST(substr(file_name, 20, 2) AS INTEGER) % 10 = 0
              THEN try_strptime(substr(file_name, 10, 12), '%Y%m%d%H%M') AT TIME ZONE 'UTC' END AS slot_ts
  FROM slot_files WHERE zone = 'landing'),
delays AS (
  SELECT *, (epoch_us(delivered_at) - epoch_us(slot_ts + INTERVAL 10 MINUTE)) / 1000000.0 AS delay_seconds
  FROM slots WHERE slot_ts IS NOT NULL)
SELECT file_id, feed_id, file_name, slot_ts, delivered_at, CAST(delay_seconds AS DOUBLE) AS delay_seconds
FROM delays WHERE delay_seconds > 3600
