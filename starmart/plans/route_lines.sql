-- route lines: reference result from the raw sources, in DuckDB SQL.
SELECT route_id AS id_route, route_short_name, route_long_name,
       CASE WHEN regexp_full_match(route_color, '#?[0-9A-Fa-f]{6}')
            THEN '#' || upper(right(route_color, 6)) END AS route_color
FROM gtfs_routes
WHERE (route_short_name IS NULL OR length(route_short_name) <= 20)
  AND (route_long_name IS NULL OR length(route_long_name) <= 255)
