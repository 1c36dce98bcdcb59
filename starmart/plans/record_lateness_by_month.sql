-- record lateness by month: reference result from the raw sources, in DuckDB SQL.
WITH rec AS (SELECT DISTINCT * FROM gtfs_stop_times),
l AS (SELECT CAST(year(service_date) AS INTEGER) AS year, CAST(month(service_date) AS INTEGER) AS month,
             CAST(CAST(recorded_at AS DATE) - service_date AS INTEGER) AS lateness FROM rec)
SELECT year, month, count(*) AS records, count(*) FILTER (WHERE lateness > 1) AS late_records,
       CAST(count(*) FILTER (WHERE lateness > 1) AS DOUBLE) / count(*) AS late_share,
       CAST(max(lateness) AS INTEGER) AS max_lateness_days
FROM l GROUP BY year, month
