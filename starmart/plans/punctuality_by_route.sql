-- punctuality by route: reference result over the facts, in DuckDB SQL.
SELECT f.id_route, r.route_short_name, count(delay_minutes) AS known_delay_count,
       count(*) FILTER (WHERE delay_minutes <= 3) AS on_time_count,
       100.0 * count(*) FILTER (WHERE delay_minutes <= 3) / nullif(count(delay_minutes), 0) AS punctuality_pct
FROM facts f LEFT JOIN gtfs_routes r ON r.route_id = f.id_route GROUP BY 1, 2
