-- top delay months: reference result over the facts, in DuckDB SQL.
WITH cells AS (SELECT year, month, sum(coalesce(delay_minutes, 0)) AS d FROM facts_by_month GROUP BY year, month),
series AS (SELECT m.year, m.month, c.d FROM calendar_months m LEFT JOIN cells c USING (year, month)),
ranked AS (SELECT *, row_number() OVER (ORDER BY d DESC NULLS LAST, year, month) AS rk FROM series)
SELECT year, month, CAST(d AS DOUBLE) AS delay_minutes, CAST(rk AS INTEGER) AS rank FROM ranked WHERE rk <= 5
