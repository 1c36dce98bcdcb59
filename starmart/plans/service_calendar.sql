-- service calendar: reference result from the raw sources, in DuckDB SQL.
WITH days AS (SELECT CAST(d AS DATE) AS full_date
              FROM generate_series(DATE '2023-01-01', DATE '2025-12-31', INTERVAL 1 DAY) AS t(d)),
hol AS (SELECT full_date, min(trim(holiday_name)) AS holiday_name FROM public_holidays GROUP BY full_date)
SELECT CAST(year(full_date) * 10000 + month(full_date) * 100 + day(full_date) AS INTEGER) AS id_date,
       full_date, CAST(day(full_date) AS SMALLINT) AS day_of_month, CAST(month(full_date) AS SMALLINT) AS month,
       monthname(full_date) AS month_name, CAST(year(full_date) AS SMALLINT) AS year,
       CAST(isodow(full_date) AS SMALLINT) AS day_of_week, dayname(full_date) AS day_of_week_name,
       isodow(full_date) <= 5 AND h.holiday_name IS NULL AS is_working_day, h.holiday_name
FROM days LEFT JOIN hol h USING (full_date)
