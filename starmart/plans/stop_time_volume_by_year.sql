-- stop time volume by year: reference result from the raw sources, in DuckDB SQL.
WITH base AS (SELECT CAST(year(service_date) AS INTEGER) AS year, * FROM gtfs_stop_times),
volumes AS (SELECT year, count(*) AS rows, count(*) FILTER (WHERE actual_arrival_time IS NULL) AS missing_actual,
                   count(*) FILTER (WHERE CAST(split_part(arrival_time, ':', 1) AS INTEGER) >= 24) AS after_midnight,
                   count(DISTINCT (trip_id, service_date, stop_sequence)) AS calls,
                   count(DISTINCT trip_id) AS distinct_trips
            FROM base GROUP BY year),
distinct_rows AS (SELECT year, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM base) GROUP BY year)
SELECT v.year, v.rows, d.distinct_rows, v.calls, v.missing_actual, v.after_midnight, v.distinct_trips
FROM volumes v JOIN distinct_rows d USING (year)
