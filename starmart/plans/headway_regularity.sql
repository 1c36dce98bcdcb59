-- headway regularity: reference result over the facts, in DuckDB SQL.
WITH v AS (SELECT f.id_route, t.direction_id, f.id_stop,
                  scheduled_seconds - lag(scheduled_seconds) OVER s AS planned,
                  actual_seconds - lag(actual_seconds) OVER a AS actual
           FROM facts f JOIN gtfs_trips t ON t.trip_id = f.id_trip
           WHERE delay_minutes IS NOT NULL
           WINDOW s AS (PARTITION BY f.id_route, t.direction_id, f.id_stop, id_date ORDER BY scheduled_seconds),
                  a AS (PARTITION BY f.id_route, t.direction_id, f.id_stop, id_date ORDER BY actual_seconds)),
w AS (SELECT id_route, direction_id, id_stop, count(actual) AS gaps,
             sum((planned / 60.0) ** 2) / nullif(2 * sum(planned / 60.0), 0) AS scheduled_wait,
             sum((actual / 60.0) ** 2) / nullif(2 * sum(actual / 60.0), 0) AS actual_wait
      FROM v GROUP BY 1, 2, 3)
SELECT *, actual_wait / nullif(scheduled_wait, 0) AS wait_ratio FROM w WHERE gaps > 0
