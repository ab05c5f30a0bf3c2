-- One row per batch key (feed, hour): the first run by requested_at, then request_id.
WITH runs AS (
  SELECT feed_id,
         try_strptime(batch_date || lpad(batch_hour, 2, '0'), '%Y%m%d%H') AT TIME ZONE 'UTC' AS batch_hour,
         request_id, requested_at
  FROM batch_requests
  WHERE regexp_full_match(batch_date, '[0-9]{8}') AND regexp_full_match(batch_hour, '[0-9]{1,2}'))
SELECT feed_id, batch_hour, request_id, requested_at FROM (
  SELECT *, row_number() OVER (PARTITION BY feed_id, batch_hour ORDER BY requested_at, request_id) AS rn
  FROM runs) WHERE rn = 1
