-- filtered summary: reference result over the facts, in DuckDB SQL.
WITH f AS (SELECT * FROM facts_by_month
           WHERE year = 2024 AND id_stop = 10007
             AND id_route IN (SELECT route_id FROM gtfs_routes WHERE route_short_name = '1'))
SELECT CASE WHEN count(*) > 0 THEN CAST(sum(coalesce(delay_minutes, 0)) AS DOUBLE) END AS delay_minutes,
       CASE WHEN count(*) > 0 THEN CAST(sum(coalesce(planned_travel_time_minutes, 0)) AS DOUBLE) END
           AS planned_travel_time_minutes,
       CASE WHEN count(*) > 0 THEN CAST(sum(coalesce(delay_caused_minutes, 0)) AS DOUBLE) END AS delay_caused_minutes,
       CASE WHEN count(*) > 0 THEN CAST(sum(coalesce(repair_duration_minutes, 0)) AS BIGINT) END
           AS repair_duration_minutes,
       count(*) AS operation_count,
       100.0 * count(*) FILTER (WHERE delay_minutes <= 3) / nullif(count(delay_minutes), 0) AS punctuality_pct,
       100.0 * count(*) FILTER (WHERE id_malfunction <> -1 AND coalesce(is_on_site_repair, false))
           / nullif(count(*) FILTER (WHERE id_malfunction <> -1), 0) AS on_site_repair_pct
FROM f
