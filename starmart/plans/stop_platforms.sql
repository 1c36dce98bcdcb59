-- stop platforms: reference result from the raw sources, in DuckDB SQL.
SELECT stop_id AS id_stop, trim(stop_name) AS stop_name,
       CASE WHEN stop_lat IS NULL OR stop_lat = 0 THEN NULL ELSE CAST(stop_lat AS DECIMAL(9, 6)) END AS stop_lat,
       CASE WHEN stop_lon IS NULL OR stop_lon = 0 THEN NULL ELSE CAST(stop_lon AS DECIMAL(9, 6)) END AS stop_lon,
       stop_code, district
FROM gtfs_stops WHERE stop_name IS NULL OR length(trim(stop_name)) <= 100
