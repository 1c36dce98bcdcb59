-- rejected stop time records: reference result from the raw sources, in DuckDB SQL.
WITH rec AS (SELECT DISTINCT * FROM gtfs_stop_times),
assessed AS (
    SELECT rec.trip_id, rec.service_date, rec.stop_sequence, rec.recorded_at,
           CASE WHEN rec.service_date NOT BETWEEN DATE '2023-01-01' AND DATE '2025-12-31' THEN 'date_out_of_range'
                WHEN t.trip_id IS NULL THEN 'unknown_trip'
                WHEN r.route_id IS NULL THEN 'unknown_route'
                WHEN s.stop_id IS NULL THEN 'unknown_stop'
                WHEN NOT regexp_full_match(rec.arrival_time, '[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]')
                  OR (rec.actual_arrival_time IS NOT NULL
                      AND NOT regexp_full_match(rec.actual_arrival_time, '[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]'))
                THEN 'bad_time' END AS reason
    FROM rec LEFT JOIN gtfs_trips t ON t.trip_id = rec.trip_id
    LEFT JOIN gtfs_routes r ON r.route_id = t.route_id
    LEFT JOIN gtfs_stops s ON s.stop_id = rec.stop_id)
SELECT * FROM assessed WHERE reason IS NOT NULL
