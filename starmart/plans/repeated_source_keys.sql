-- repeated source keys: reference result from the raw sources, in DuckDB SQL.
WITH k AS (
    SELECT 'tram_csv' AS table_name, strftime(snapshot_date, '%Y-%m-%d') || '|' || trim(tram_id) AS key_value,
           to_json(tram_csv) AS row_text FROM tram_csv
    UNION ALL SELECT 'malfunction_csv', strftime(snapshot_date, '%Y-%m-%d') || '|' || trim(malfunction_id),
           to_json(malfunction_csv) FROM malfunction_csv
    UNION ALL SELECT 'driver_csv', strftime(snapshot_date, '%Y-%m-%d') || '|' || trim(driver_pesel),
           to_json(driver_csv) FROM driver_csv
    UNION ALL SELECT 'gtfs_stop_times', CAST(trip_id AS VARCHAR) || '|' || strftime(service_date, '%Y-%m-%d') || '|'
           || CAST(stop_sequence AS VARCHAR), to_json(gtfs_stop_times) FROM gtfs_stop_times
    UNION ALL SELECT 'incident_log', CAST(incident_id AS VARCHAR), to_json(incident_log) FROM incident_log
    UNION ALL SELECT 'daily_weather', strftime(full_date, '%Y-%m-%d') || '|' || district, to_json(daily_weather)
           FROM daily_weather
    UNION ALL SELECT 'public_holidays', strftime(full_date, '%Y-%m-%d'), to_json(public_holidays) FROM public_holidays)
SELECT table_name, key_value, count(*) AS n_rows, count(DISTINCT row_text) AS n_distinct_rows
FROM k GROUP BY table_name, key_value HAVING count(*) > 1
