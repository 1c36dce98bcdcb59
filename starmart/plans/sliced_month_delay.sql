-- sliced month delay: reference result over the facts, in DuckDB SQL.
WITH sliced AS (
    SELECT * FROM facts_by_month
    WHERE isodow(service_date) <= 5
      AND service_date NOT IN (SELECT full_date FROM public_holidays)
      AND (id_time BETWEEN 600 AND 959 OR id_time BETWEEN 1500 AND 1859)),
cells AS (SELECT year, month, sum(coalesce(delay_minutes, 0)) AS d, count(*) AS n FROM sliced GROUP BY year, month)
SELECT m.year, m.month, CAST(c.d AS DOUBLE) AS delay_minutes, CAST(c.n AS BIGINT) AS operation_count
FROM calendar_months m LEFT JOIN cells c USING (year, month)
