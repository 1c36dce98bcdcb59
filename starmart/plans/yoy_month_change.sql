-- yoy month change: reference result over the facts, in DuckDB SQL.
WITH cells AS (SELECT year, month, sum(coalesce(delay_minutes, 0)) AS d FROM facts_by_month GROUP BY year, month),
series AS (SELECT m.year, m.month, c.d FROM calendar_months m LEFT JOIN cells c USING (year, month))
SELECT s.year, s.month, CAST(s.d AS DOUBLE) AS delay_minutes, CAST(p.d AS DOUBLE) AS prior_year_delay,
       CASE WHEN p.d <> 0 THEN CAST(s.d - p.d AS DOUBLE) * 100.0 / CAST(p.d AS DOUBLE) END AS change_pct
FROM series s LEFT JOIN series p ON p.year = s.year - 1 AND p.month = s.month
WHERE s.year IN (2024, 2025)
