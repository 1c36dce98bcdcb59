-- proposed arrivals: lower median of observed arrivals, never running backwards, in DuckDB SQL.
WITH stops AS (
    SELECT id_trip, stop_sequence, quantile_disc(actual_seconds, 0.5) AS typical, count(delay_minutes) AS known_calls,
           count(*) FILTER (delay_minutes <= 3) AS on_time
    FROM facts GROUP BY id_trip, stop_sequence),
proposed AS (SELECT *, max(typical) OVER (PARTITION BY id_trip ORDER BY stop_sequence) AS proposal FROM stops)
SELECT p.id_trip, p.stop_sequence, printf('%02d:%02d:%02d', p.proposal // 3600, p.proposal % 3600 // 60, p.proposal % 60) AS proposed_arrival, p.known_calls,
       p.on_time / nullif(p.known_calls, 0) AS on_time_now,
       (SELECT count(*) FROM facts f WHERE f.id_trip = p.id_trip AND f.stop_sequence = p.stop_sequence AND f.actual_seconds <= p.proposal + 180)
           / nullif(p.known_calls, 0) AS on_time_proposed
FROM proposed p
