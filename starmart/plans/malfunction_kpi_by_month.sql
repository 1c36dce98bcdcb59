-- malfunction kpi by month: reference result over the facts, in DuckDB SQL.
WITH cells AS (SELECT year, month, count(*) FILTER (WHERE id_malfunction <> -1) AS v
               FROM facts_by_month GROUP BY year, month),
series AS (SELECT m.year, m.month, c.v, lag(c.v) OVER (ORDER BY m.year, m.month) AS p
           FROM calendar_months m LEFT JOIN cells c USING (year, month))
SELECT year, month, CAST(v AS BIGINT) AS kpi_value,
       CASE WHEN v IS NOT NULL AND p IS NOT NULL THEN CAST(p * 0.97 AS DOUBLE) END AS kpi_goal,
       CAST(CASE WHEN v IS NULL OR p IS NULL THEN NULL WHEN v <= p * 0.97 THEN 1 WHEN v <= p THEN 0 ELSE -1 END
            AS INTEGER) AS kpi_status
FROM series
