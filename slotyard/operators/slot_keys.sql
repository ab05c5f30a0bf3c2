-- Each listed file with its ten-minute slot, batch hour, slot of the hour and canonical name.
WITH parsed AS (
  SELECT file_id, file_name,
         CASE WHEN regexp_full_match(file_name, 'stations\.[0-9]{12}\.csv')
                   AND TRY_CAST(substr(file_name, 20, 2) AS INTEGER) % 10 = 0
              THEN try_strptime(substr(file_name, 10, 12), '%Y%m%d%H%M') END AS slot_local
  FROM slot_files)
SELECT file_id, file_name,
       slot_local AT TIME ZONE 'UTC' AS slot_ts,
       date_trunc('hour', slot_local) AT TIME ZONE 'UTC' AS batch_hour,
       CAST(minute(slot_local) / 10 AS INTEGER) AS slot,
       CASE WHEN slot_local IS NOT NULL
            THEN 'stations.' || strftime(slot_local, '%Y%m%d%H%M') || '.csv' END AS canonical_name
FROM parsed
