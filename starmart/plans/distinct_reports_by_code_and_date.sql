-- distinct reports by code and date: incidents counted once per incident id, in DuckDB SQL.
WITH reports AS (SELECT DISTINCT incident_id, malfunction_id, service_date, delay_caused_minutes FROM incident_log)
SELECT malfunction_id, service_date, count(*) AS incidents,
       CAST(sum(coalesce(delay_caused_minutes, 0)) AS DOUBLE) AS delay_caused_minutes
FROM reports GROUP BY malfunction_id, service_date
