-- late spells by line: runs of calls over ten minutes late without a pause over half an hour, in DuckDB SQL.
WITH late AS (
    SELECT *, CAST(service_date AS TIMESTAMP) + to_seconds(actual_seconds) AS came FROM facts WHERE delay_minutes > 10),
marked AS (
    SELECT *, CASE WHEN came - lag(came) OVER w <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS opens
    FROM late WINDOW w AS (PARTITION BY id_route ORDER BY came)),
numbered AS (SELECT *, sum(opens) OVER (PARTITION BY id_route ORDER BY came RANGE UNBOUNDED PRECEDING) AS spell FROM marked)
SELECT id_route, min(came) AS started_at, max(came) AS ended_at, count(*) AS late_calls, count(DISTINCT (id_trip, id_date)) AS trip_runs,
       count(DISTINCT id_stop) AS stops, max(delay_minutes) AS max_delay_minutes,
       count(*) FILTER (id_malfunction <> -1) AS malfunctions
FROM numbered GROUP BY id_route, spell
