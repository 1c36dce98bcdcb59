-- delay trend: reference result over the facts, in DuckDB SQL.
WITH cells AS (SELECT year, month, sum(coalesce(delay_minutes, 0)) AS d FROM facts_by_month GROUP BY year, month),
series AS (SELECT m.year, m.month, c.d, lag(c.d) OVER (ORDER BY m.year, m.month) AS p
           FROM calendar_months m LEFT JOIN cells c USING (year, month))
SELECT year, month, CAST(d AS DOUBLE) AS delay_minutes, CAST(p AS DOUBLE) AS previous_delay,
       CAST(d - p AS DOUBLE) AS change
FROM series
