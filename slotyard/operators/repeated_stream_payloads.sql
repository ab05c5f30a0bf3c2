-- Payloads sent more than once under the same partition key, with their copies and arrival spread.
SELECT partition_key, data, count(*) AS copies, arg_min(record_seq, record_seq) AS first_record_seq,
       min(arrived_at) AS first_arrived_at, max(arrived_at) AS last_arrived_at,
       CAST((epoch_us(max(arrived_at)) - epoch_us(min(arrived_at))) / 1000000.0 AS DOUBLE) AS spread_seconds
FROM stream_records
GROUP BY partition_key, data
HAVING count(*) > 1
