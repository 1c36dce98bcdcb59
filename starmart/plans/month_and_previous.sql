-- month and previous: reference result over the facts, in DuckDB SQL.
WITH cells AS (SELECT year, month, sum(coalesce(delay_minutes, 0)) AS d FROM facts_by_month GROUP BY year, month)
SELECT m.position, m.year, m.month, CAST(c.d AS DOUBLE) AS delay_minutes
FROM calendar_months m LEFT JOIN cells c USING (year, month) WHERE m.position IN (3, 4)
