-- incident attachment problems: reference result from the raw sources, in DuckDB SQL.
WITH inc AS (SELECT DISTINCT incident_id, trip_id, service_date, stop_sequence, malfunction_id FROM incident_log),
call_keys AS (SELECT DISTINCT trip_id, service_date, stop_sequence FROM gtfs_stop_times),
shared AS (SELECT trip_id, service_date, stop_sequence FROM (SELECT DISTINCT incident_id, trip_id, service_date, stop_sequence FROM inc)
           GROUP BY ALL HAVING count(*) > 1)
SELECT DISTINCT * FROM (
    SELECT incident_id, trip_id, service_date, stop_sequence, 'no_call' AS problem FROM inc
    WHERE (trip_id, service_date, stop_sequence) NOT IN (SELECT (trip_id, service_date, stop_sequence) FROM call_keys)
    UNION ALL
    SELECT incident_id, trip_id, service_date, stop_sequence, 'unknown_code' FROM inc
    WHERE malfunction_id NOT IN (SELECT id_malfunction FROM malfunction_dim)
    UNION ALL
    SELECT incident_id, trip_id, service_date, stop_sequence, 'shared_call' FROM inc
    WHERE (trip_id, service_date, stop_sequence) IN (SELECT (trip_id, service_date, stop_sequence) FROM shared))
