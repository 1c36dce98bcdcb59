-- delay growth along trip: reference result over the facts, in DuckDB SQL.
SELECT f.id_route, t.direction_id, f.stop_sequence, count(*) AS calls, count(f.delay_minutes) AS known_delay_count,
       CAST(sum(f.delay_minutes) AS DOUBLE) / nullif(count(f.delay_minutes), 0) AS mean_delay
FROM facts f LEFT JOIN gtfs_trips t ON t.trip_id = f.id_trip
GROUP BY 1, 2, 3
