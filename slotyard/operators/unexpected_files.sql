-- Landing deliveries whose names are not slot names, and whether a '*.csv' scan reads them.
SELECT file_id, feed_id, file_name, byte_size, suffix(file_name, '.csv') AS read_as_csv
FROM slot_files
WHERE zone = 'landing'
  AND NOT coalesce(regexp_full_match(file_name, 'stations\.[0-9]{12}\.csv')
                   AND TRY_CAST(substr(file_name, 20, 2) AS INTEGER) % 10 = 0
                   AND try_strptime(substr(file_name, 10, 12), '%Y%m%d%H%M') IS NOT NULL, false)
