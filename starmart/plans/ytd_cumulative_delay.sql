-- ytd cumulative delay: reference result over the facts, in DuckDB SQL.
WITH cells AS (SELECT year, month, sum(coalesce(delay_minutes, 0)) AS d FROM facts_by_month GROUP BY year, month),
series AS (SELECT m.year, m.month, c.d FROM calendar_months m LEFT JOIN cells c USING (year, month))
SELECT year, month, CAST(d AS DOUBLE) AS delay_minutes,
       CAST(sum(d) OVER (PARTITION BY year ORDER BY month ROWS UNBOUNDED PRECEDING) AS DOUBLE) AS ytd_delay
FROM series
