-- route month kpi: reference result over the facts, in DuckDB SQL.
WITH cells AS (SELECT id_route, year, month, sum(coalesce(delay_minutes, 0)) AS d
               FROM facts_by_month GROUP BY 1, 2, 3),
grid AS (SELECT r.id_route, m.year, m.month FROM (SELECT DISTINCT id_route FROM facts) r CROSS JOIN calendar_months m),
series AS (SELECT g.id_route, g.year, g.month, c.d,
                  lag(c.d) OVER (PARTITION BY g.id_route ORDER BY g.year, g.month) AS p
           FROM grid g LEFT JOIN cells c USING (id_route, year, month))
SELECT id_route, year, month, CAST(d AS DOUBLE) AS kpi_value,
       CASE WHEN d IS NOT NULL AND p IS NOT NULL THEN CAST(p * 0.98 AS DOUBLE) END AS kpi_goal,
       CAST(CASE WHEN d IS NULL OR p IS NULL THEN NULL WHEN d <= p * 0.98 THEN 1 WHEN d <= p THEN 0 ELSE -1 END
            AS INTEGER) AS kpi_status
FROM series
