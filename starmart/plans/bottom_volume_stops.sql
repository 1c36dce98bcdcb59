-- bottom volume stops: reference result over the facts, in DuckDB SQL.
WITH cells AS (SELECT id_stop, count(*) AS n FROM facts GROUP BY id_stop),
ranked AS (SELECT s.stop_id AS id_stop, c.n, row_number() OVER (ORDER BY c.n ASC NULLS FIRST, s.stop_id) AS rk
           FROM gtfs_stops s LEFT JOIN cells c ON c.id_stop = s.stop_id)
SELECT CAST(rk AS INTEGER) AS rank, id_stop, CAST(n AS BIGINT) AS operation_count FROM ranked WHERE rk <= 10
