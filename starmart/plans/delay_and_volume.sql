-- delay and volume: reference result over the facts, in DuckDB SQL.
SELECT year, month, CAST(sum(coalesce(delay_minutes, 0)) AS DOUBLE) AS delay_minutes, count(*) AS operation_count
FROM facts_by_month GROUP BY year, month
