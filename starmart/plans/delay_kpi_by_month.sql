-- delay kpi by month: reference result over the facts, in DuckDB SQL.
WITH cells AS (SELECT year, month, sum(coalesce(delay_minutes, 0)) AS d FROM facts_by_month GROUP BY year, month),
series AS (SELECT m.year, m.month, c.d, lag(c.d) OVER (ORDER BY m.year, m.month) AS p
           FROM calendar_months m LEFT JOIN cells c USING (year, month))
SELECT year, month, CAST(d AS DOUBLE) AS kpi_value,
       CASE WHEN d IS NOT NULL AND p IS NOT NULL THEN CAST(p * 0.98 AS DOUBLE) END AS kpi_goal,
       CAST(CASE WHEN d IS NULL OR p IS NULL THEN NULL WHEN d <= p * 0.98 THEN 1 WHEN d <= p THEN 0 ELSE -1 END
            AS INTEGER) AS kpi_status
FROM series
