-- route direction balance: reference result over the facts, in DuckDB SQL.
SELECT f.id_route, t.direction_id, count(*) AS operation_count,
       CAST(sum(coalesce(f.delay_minutes, 0)) AS DOUBLE) AS delay_minutes,
       CAST(sum(coalesce(f.delay_minutes, 0)) AS DOUBLE) / count(*) AS avg_delay
FROM facts f LEFT JOIN gtfs_trips t ON t.trip_id = f.id_trip
GROUP BY 1, 2
