-- streamed summary by date and route: the daily route summary a stop-time stream keeps, in DuckDB SQL.
SELECT id_date, id_route,
       CAST(sum(coalesce(delay_minutes, 0)) AS DOUBLE) AS delay_minutes,
       count(*) AS operation_count, count(delay_minutes) AS known_delay_count,
       count(*) FILTER (WHERE delay_minutes <= 3) AS on_time_count,
       count(*) FILTER (WHERE id_malfunction <> -1) AS malfunction_count
FROM facts GROUP BY id_date, id_route
