-- average delay by month: reference result over the facts, in DuckDB SQL.
WITH cells AS (SELECT year, month, sum(coalesce(delay_minutes, 0)) AS d, count(*) AS n
               FROM facts_by_month GROUP BY year, month)
SELECT m.year, m.month, CAST(c.d AS DOUBLE) AS delay_minutes, CAST(c.d AS DOUBLE) / CAST(c.n AS DOUBLE) AS avg_delay
FROM calendar_months m LEFT JOIN cells c USING (year, month) WHERE m.year = 2024
