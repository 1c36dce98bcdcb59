-- wheelchair service share: reference result over the facts, in DuckDB SQL.
SELECT f.id_route, count(*) AS operation_count,
       count(*) FILTER (WHERE t.wheelchair_accessible = 1) AS accessible_count,
       CAST(count(*) FILTER (WHERE t.wheelchair_accessible = 1) AS DOUBLE) / count(*) AS accessible_share
FROM facts f LEFT JOIN gtfs_trips t ON t.trip_id = f.id_trip
GROUP BY 1
