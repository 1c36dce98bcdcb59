-- holiday vs working day: reference result over the facts, in DuckDB SQL.
WITH days AS (
    SELECT CAST(d AS DATE) AS full_date,
           CASE WHEN CAST(d AS DATE) IN (SELECT full_date FROM public_holidays) THEN 'holiday'
                WHEN isodow(d) >= 6 THEN 'weekend' ELSE 'working' END AS day_type
    FROM generate_series(DATE '2023-01-01', DATE '2025-12-31', INTERVAL 1 DAY) AS t(d)),
per_day AS (SELECT service_date AS full_date, count(*) AS n, sum(coalesce(delay_minutes, 0)) AS d
            FROM facts GROUP BY service_date)
SELECT day_type, count(*) AS days, CAST(coalesce(sum(n), 0) AS BIGINT) AS operation_count,
       CAST(coalesce(sum(d), 0) AS DOUBLE) AS delay_minutes,
       CAST(coalesce(sum(d), 0) AS DOUBLE) / count(*) AS delay_per_day
FROM days LEFT JOIN per_day USING (full_date) GROUP BY day_type
