-- Per feed: delay statistics of slot-file deliveries to landing and the number of late ones.
WITH slots AS (
  SELECT feed_id, delivered_at,
         CASE WHEN regexp_full_match(file_name, 'stations\.[0-9]{12}\.csv')
                   AND TRY_CAST(substr(file_name, 20, 2) AS INTEGER) % 10 = 0
              THEN try_strptime(substr(file_name, 10, 12), '%Y%m%d%H%M') AT TIME ZONE 'UTC' END AS slot_ts
  FROM slot_files WHERE zone = 'landing'),
delays AS (
  SELECT feed_id, CAST((epoch_us(delivered_at) - epoch_us(slot_ts + INTERVAL 10 MINUTE)) / 1000000.0 AS DOUBLE) AS d
  FROM slots WHERE slot_ts IS NOT NULL)
SELECT feed_id, count(*) AS deliveries, min(d) AS min_delay_seconds, max(d) AS max_delay_seconds,
       avg(d) AS avg_delay_seconds, count(*) FILTER (WHERE d > 3600) AS late
FROM delays GROUP BY feed_id
