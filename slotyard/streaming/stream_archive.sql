-- Per arrival hour: records kept and quarantined, stations and elevation metrics.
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
  FROM objects)
SELECT date_trunc('hour', arrived_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS arrival_hour,
       count(*) FILTER (good) AS archived, count(*) FILTER (NOT good) AS quarantined,
       count(DISTINCT id) FILTER (good) AS stations, min(elevation) FILTER (good) AS min_elevation,
       max(elevation) FILTER (good) AS max_elevation, avg(elevation) FILTER (good) AS average_elevation
FROM (SELECT *, valid AND id IS NOT NULL AND elevation IS NOT NULL AS good FROM typed) GROUP BY ALL
