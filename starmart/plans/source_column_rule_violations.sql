-- source column rule violations: reference result from the raw sources, in DuckDB SQL.
WITH v AS (
    SELECT 'gtfs_routes' AS table_name, 'route_short_name' AS column_name, 'null' AS rule,
           count(*) FILTER (WHERE NULLIF(replace(route_short_name, chr(13), ''), '') IS NULL) AS n_rows FROM gtfs_routes
    UNION ALL SELECT 'gtfs_routes', 'route_short_name', 'too_long', count(*) FILTER (WHERE length(replace(route_short_name, chr(13), '')) > 20) FROM gtfs_routes
    UNION ALL SELECT 'gtfs_routes', 'route_long_name', 'null', count(*) FILTER (WHERE NULLIF(replace(route_long_name, chr(13), ''), '') IS NULL) FROM gtfs_routes
    UNION ALL SELECT 'gtfs_routes', 'route_long_name', 'too_long', count(*) FILTER (WHERE length(replace(route_long_name, chr(13), '')) > 255) FROM gtfs_routes
    UNION ALL SELECT 'gtfs_routes', 'route_color', 'too_long', count(*) FILTER (WHERE length(replace(route_color, chr(13), '')) > 7) FROM gtfs_routes
    UNION ALL SELECT 'gtfs_stops', 'stop_name', 'null', count(*) FILTER (WHERE NULLIF(replace(stop_name, chr(13), ''), '') IS NULL) FROM gtfs_stops
    UNION ALL SELECT 'gtfs_stops', 'stop_name', 'too_long', count(*) FILTER (WHERE length(replace(stop_name, chr(13), '')) > 100) FROM gtfs_stops
    UNION ALL SELECT 'gtfs_stops', 'stop_code', 'too_long', count(*) FILTER (WHERE length(replace(stop_code, chr(13), '')) > 50) FROM gtfs_stops
    UNION ALL SELECT 'gtfs_stops', 'district', 'too_long', count(*) FILTER (WHERE length(replace(district, chr(13), '')) > 100) FROM gtfs_stops
    UNION ALL SELECT 'gtfs_trips', 'trip_headsign', 'null', count(*) FILTER (WHERE NULLIF(replace(trip_headsign, chr(13), ''), '') IS NULL) FROM gtfs_trips
    UNION ALL SELECT 'gtfs_trips', 'trip_headsign', 'too_long', count(*) FILTER (WHERE length(replace(trip_headsign, chr(13), '')) > 255) FROM gtfs_trips
    UNION ALL SELECT 'gtfs_trips', 'trip_short_name', 'too_long', count(*) FILTER (WHERE length(replace(trip_short_name, chr(13), '')) > 50) FROM gtfs_trips
    UNION ALL SELECT 'tram_csv', 'tram_id', 'null', count(*) FILTER (WHERE NULLIF(replace(tram_id, chr(13), ''), '') IS NULL) FROM tram_csv
    UNION ALL SELECT 'tram_csv', 'production_date', 'null', count(*) FILTER (WHERE NULLIF(replace(production_date, chr(13), ''), '') IS NULL) FROM tram_csv
    UNION ALL SELECT 'tram_csv', 'model', 'null', count(*) FILTER (WHERE NULLIF(replace(model, chr(13), ''), '') IS NULL) FROM tram_csv
    UNION ALL SELECT 'tram_csv', 'model', 'too_long', count(*) FILTER (WHERE length(replace(model, chr(13), '')) > 100) FROM tram_csv
    UNION ALL SELECT 'malfunction_csv', 'malfunction_id', 'null', count(*) FILTER (WHERE NULLIF(replace(malfunction_id, chr(13), ''), '') IS NULL) FROM malfunction_csv
    UNION ALL SELECT 'malfunction_csv', 'type', 'null', count(*) FILTER (WHERE NULLIF(replace(type, chr(13), ''), '') IS NULL) FROM malfunction_csv
    UNION ALL SELECT 'malfunction_csv', 'type', 'too_long', count(*) FILTER (WHERE length(replace(type, chr(13), '')) > 100) FROM malfunction_csv
    UNION ALL SELECT 'malfunction_csv', 'description', 'too_long', count(*) FILTER (WHERE length(replace(description, chr(13), '')) > 255) FROM malfunction_csv
    UNION ALL SELECT 'driver_csv', 'driver_pesel', 'null', count(*) FILTER (WHERE NULLIF(replace(driver_pesel, chr(13), ''), '') IS NULL) FROM driver_csv
    UNION ALL SELECT 'driver_csv', 'driver_pesel', 'too_long', count(*) FILTER (WHERE length(replace(driver_pesel, chr(13), '')) > 11) FROM driver_csv
    UNION ALL SELECT 'driver_csv', 'driver_name', 'null', count(*) FILTER (WHERE NULLIF(replace(driver_name, chr(13), ''), '') IS NULL) FROM driver_csv
    UNION ALL SELECT 'driver_csv', 'driver_name', 'too_long', count(*) FILTER (WHERE length(replace(driver_name, chr(13), '')) > 50) FROM driver_csv
    UNION ALL SELECT 'driver_csv', 'driver_surname', 'null', count(*) FILTER (WHERE NULLIF(replace(driver_surname, chr(13), ''), '') IS NULL) FROM driver_csv
    UNION ALL SELECT 'driver_csv', 'driver_surname', 'too_long', count(*) FILTER (WHERE length(replace(driver_surname, chr(13), '')) > 50) FROM driver_csv
    UNION ALL SELECT 'driver_csv', 'experience_category', 'too_long', count(*) FILTER (WHERE length(replace(experience_category, chr(13), '')) > 50) FROM driver_csv)
SELECT * FROM v WHERE n_rows > 0
