-- scheduled trips: reference result from the raw sources, in DuckDB SQL.
SELECT trip_id AS id_trip, trim(trip_headsign) AS trip_headsign, trip_short_name,
       CASE direction_id WHEN 1 THEN true WHEN 0 THEN false END AS direction_id,
       coalesce(wheelchair_accessible = 1, false) AS wheelchair_accessible
FROM gtfs_trips WHERE trip_headsign IS NULL OR length(trim(trip_headsign)) <= 255
