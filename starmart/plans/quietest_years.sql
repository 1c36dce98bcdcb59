-- quietest years: reference result over the facts, in DuckDB SQL.
WITH years AS (SELECT CAST(y AS INTEGER) AS year FROM range(2023, 2026) AS t(y)),
cells AS (SELECT year, count(*) AS n FROM facts_by_month GROUP BY year),
ranked AS (SELECT y.year, c.n, row_number() OVER (ORDER BY c.n ASC NULLS FIRST, y.year) AS rk
           FROM years y LEFT JOIN cells c USING (year))
SELECT year, CAST(n AS BIGINT) AS operation_count, CAST(rk AS INTEGER) AS rank FROM ranked WHERE rk <= 3
