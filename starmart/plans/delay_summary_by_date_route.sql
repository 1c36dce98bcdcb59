-- delay summary by date route: reference result over the facts, in DuckDB SQL.
SELECT id_date, id_route,
       CAST(sum(coalesce(delay_minutes, 0)) AS DOUBLE) AS delay_minutes,
       CAST(sum(coalesce(planned_travel_time_minutes, 0)) AS DOUBLE) AS planned_travel_time_minutes,
       CAST(sum(coalesce(delay_caused_minutes, 0)) AS DOUBLE) AS delay_caused_minutes,
       CAST(sum(coalesce(repair_duration_minutes, 0)) AS BIGINT) AS repair_duration_minutes,
       count(*) AS operation_count, count(delay_minutes) AS known_delay_count,
       count(*) FILTER (WHERE delay_minutes <= 3) AS on_time_count,
       count(*) FILTER (WHERE id_malfunction <> -1) AS malfunction_count,
       count(*) FILTER (WHERE id_malfunction <> -1 AND coalesce(is_on_site_repair, false)) AS on_site_count
FROM facts GROUP BY id_date, id_route
