-- monthly route rollup: reference result over the facts, in DuckDB SQL.
SELECT year, month, id_route, CAST(sum(coalesce(delay_minutes, 0)) AS DOUBLE) AS delay_minutes,
       count(*) AS operation_count,
       CAST(sum(coalesce(delay_minutes, 0)) AS DOUBLE) / count(*) AS avg_delay,
       100.0 * count(*) FILTER (WHERE delay_minutes <= 3) / nullif(count(delay_minutes), 0) AS punctuality_pct
FROM facts_by_month GROUP BY 1, 2, 3
