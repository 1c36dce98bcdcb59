-- dangling source references: reference result from the raw sources, in DuckDB SQL.
WITH refs AS (
    SELECT 'gtfs_trips.route_id' AS child, CAST(route_id AS VARCHAR) AS value FROM gtfs_trips
    WHERE route_id IS NOT NULL AND route_id NOT IN (SELECT route_id FROM gtfs_routes)
    UNION ALL SELECT 'gtfs_stop_times.trip_id', CAST(trip_id AS VARCHAR) FROM gtfs_stop_times
    WHERE trip_id IS NOT NULL AND trip_id NOT IN (SELECT trip_id FROM gtfs_trips)
    UNION ALL SELECT 'gtfs_stop_times.stop_id', CAST(stop_id AS VARCHAR) FROM gtfs_stop_times
    WHERE stop_id IS NOT NULL AND stop_id NOT IN (SELECT stop_id FROM gtfs_stops)
    UNION ALL SELECT 'incident_log.call', CAST(trip_id AS VARCHAR) || '|' || strftime(service_date, '%Y-%m-%d') || '|'
           || CAST(stop_sequence AS VARCHAR) FROM incident_log i
    WHERE NOT EXISTS (SELECT 1 FROM gtfs_stop_times s WHERE s.trip_id = i.trip_id
                      AND s.service_date = i.service_date AND s.stop_sequence = i.stop_sequence)
    UNION ALL SELECT 'incident_log.malfunction_id', CAST(malfunction_id AS VARCHAR) FROM incident_log
    WHERE malfunction_id IS NOT NULL AND malfunction_id NOT IN (SELECT id_malfunction FROM malfunction_dim)
    UNION ALL SELECT 'gtfs_trips.tram_id', CAST(tram_id AS VARCHAR) FROM gtfs_trips
    WHERE tram_id IS NOT NULL AND tram_id NOT IN (SELECT id_tram FROM tram_dim)
    UNION ALL SELECT 'gtfs_trips.driver_pesel', driver_pesel FROM gtfs_trips
    WHERE driver_pesel IS NOT NULL AND driver_pesel NOT IN (SELECT driver_pesel FROM driver_dim))
SELECT child, value, count(*) AS n_rows FROM refs GROUP BY child, value
