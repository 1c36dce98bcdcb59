-- months over threshold: reference result over the facts, in DuckDB SQL.
SELECT year, month, CAST(sum(coalesce(delay_minutes, 0)) AS DOUBLE) AS delay_minutes
FROM facts_by_month GROUP BY year, month HAVING sum(coalesce(delay_minutes, 0)) > 200000
