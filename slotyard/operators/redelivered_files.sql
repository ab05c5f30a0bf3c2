-- Landing paths delivered more than once, with the current delivery.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY feed_id, path ORDER BY delivered_at DESC, file_id DESC) AS rn,
         count(*) OVER (PARTITION BY feed_id, path) AS deliveries,
         min(delivered_at) OVER (PARTITION BY feed_id, path) AS first_delivered_at
  FROM slot_files WHERE zone = 'landing')
SELECT feed_id, path, deliveries, first_delivered_at, delivered_at AS last_delivered_at,
       file_id AS current_file_id, byte_size AS current_byte_size
FROM ranked WHERE rn = 1 AND deliveries > 1
