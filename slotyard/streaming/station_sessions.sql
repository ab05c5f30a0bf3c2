-- Per station: longest series of records each at most 60 minutes after the one before.
WITH decoded AS (
  SELECT record_seq, partition_key, arrived_at, data,
         coalesce(CASE WHEN json_valid(data) THEN json_type(data) END = 'OBJECT', false) AS valid
  FROM stream_records),
objects AS (
  SELECT *, CASE WHEN valid THEN data END AS j FROM decoded),
typed AS (
  SELECT record_seq, partition_key, arrived_at, data, valid,
         CASE WHEN valid AND json_type(j, '$.id') IN ('UBIGINT', 'BIGINT')
              THEN TRY_CAST(json_extract_string(j, '$.id') AS INTEGER) END AS id,
         CASE WHEN valid AND json_type(j, '$.name') = 'VARCHAR' THEN json_extract_string(j, '$.name') END AS name,
         CASE WHEN valid AND json_type(j, '$.address') = 'VARCHAR' THEN json_extract_string(j, '$.address') END AS address,
         CASE WHEN valid AND json_type(j, '$.lon') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')
              THEN TRY_CAST(json_extract_string(j, '$.lon') AS DOUBLE) END AS lon,
         CASE WHEN valid AND json_type(j, '$.lat') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')
              THEN TRY_CAST(json_extract_string(j, '$.lat') AS DOUBLE) END AS lat,
         CASE WHEN valid AND json_type(j, '$.elevation') IN ('UBIGINT', 'BIGINT')
              THEN TRY_CAST(json_extract_string(j, '$.elevation') AS INTEGER) END AS elevation
  FROM objects),
marked AS (
  SELECT *, coalesce(arrived_at - lag(arrived_at) OVER w > INTERVAL 60 MINUTES, true)::INT AS starts
  FROM typed WHERE id IS NOT NULL WINDOW w AS (PARTITION BY id ORDER BY arrived_at, record_seq)),
numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY id ORDER BY arrived_at, record_seq ROWS UNBOUNDED PRECEDING) AS session
  FROM marked)
SELECT id, min(arrived_at) AS session_start, max(arrived_at) AS session_end, count(*) AS records,
       min(elevation) AS min_elevation, max(elevation) AS max_elevation
FROM numbered GROUP BY id, session
