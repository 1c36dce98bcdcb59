-- missed transfers by lines: connections offered within ten minutes and 300 metres, and those missed, in DuckDB SQL.
WITH visits AS (
    SELECT f.id_trip, f.id_date, f.stop_sequence, f.id_route, f.id_stop, f.scheduled_seconds AS sched, f.actual_seconds AS actual, t.direction_id
    FROM facts f JOIN gtfs_trips t ON t.trip_id = f.id_trip WHERE f.delay_minutes IS NOT NULL),
placed AS (SELECT stop_id, radians(stop_lat) AS lat, radians(stop_lon) AS lon FROM gtfs_stops WHERE stop_lat <> 0 AND stop_lon <> 0),
near AS (
    SELECT stop_id AS a, stop_id AS b FROM gtfs_stops
    UNION
    SELECT p.stop_id, q.stop_id FROM placed p JOIN placed q
      ON 2 * 6371000 * asin(least(1, sqrt(sin((q.lat - p.lat) / 2) ** 2 + cos(p.lat) * cos(q.lat) * sin((q.lon - p.lon) / 2) ** 2))) <= 300),
offers AS (
    SELECT v.id_route AS from_route, c.id_route AS to_route, v.id_stop AS from_stop, c.id_stop AS to_stop, c.actual < v.actual AS missed,
           row_number() OVER (PARTITION BY v.id_trip, v.id_date, v.stop_sequence, c.id_stop, c.id_route, c.direction_id
                              ORDER BY c.sched, c.id_trip, c.stop_sequence) AS place
    FROM visits v JOIN near n ON n.a = v.id_stop
    JOIN visits c ON c.id_stop = n.b AND c.id_date = v.id_date AND c.id_route <> v.id_route
                 AND c.sched > v.sched AND c.sched <= v.sched + 600)
SELECT from_route, to_route, from_stop, to_stop, count(*) AS connections, count(*) FILTER (missed) AS missed,
       count(*) FILTER (missed) / count(*) AS missed_share
FROM offers WHERE place = 1 GROUP BY ALL
