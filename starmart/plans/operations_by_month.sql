-- operations by month: reference result over the facts, in DuckDB SQL.
WITH cells AS (SELECT year, month, count(*) AS n FROM facts_by_month GROUP BY year, month)
SELECT m.year, m.month, CAST(c.n AS BIGINT) AS operation_count
FROM calendar_months m LEFT JOIN cells c USING (year, month) WHERE m.year = 2025
