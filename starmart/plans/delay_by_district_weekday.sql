-- delay by district weekday: reference result over the facts, in DuckDB SQL.
SELECT s.district, CAST(isodow(f.service_date) AS INTEGER) AS day_of_week,
       CAST(sum(coalesce(f.delay_minutes, 0)) AS DOUBLE) AS delay_minutes, count(*) AS operation_count,
       CAST(sum(coalesce(f.delay_minutes, 0)) AS DOUBLE) / count(*) AS avg_delay
FROM facts f LEFT JOIN gtfs_stops s ON s.stop_id = f.id_stop
GROUP BY 1, 2
