-- Per delivered CSV file: its records on the stream and their delays.
WITH sent AS (
  SELECT DISTINCT p.file_id, r.record_seq, r.arrived_at
  FROM publish_log p JOIN stream_records r USING (record_seq))
SELECT f.file_id, f.feed_id, f.file_name, f.delivered_at, count(s.record_seq) AS records,
       min(epoch_us(s.arrived_at) - epoch_us(f.delivered_at)) / 1e6 AS min_delay_seconds,
       max(epoch_us(s.arrived_at) - epoch_us(f.delivered_at)) / 1e6 AS max_delay_seconds,
       avg(epoch_us(s.arrived_at) - epoch_us(f.delivered_at)) / 1e6 AS avg_delay_seconds
FROM slot_files f LEFT JOIN sent s USING (file_id)
WHERE f.zone = 'landing' AND suffix(f.file_name, '.csv') AND f.byte_size > 0
GROUP BY ALL
