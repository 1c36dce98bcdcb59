-- delay share by year: reference result over the facts, in DuckDB SQL.
WITH years AS (SELECT CAST(y AS INTEGER) AS year FROM range(2023, 2026) AS t(y)),
cells AS (SELECT year, sum(coalesce(delay_minutes, 0)) AS d FROM facts_by_month GROUP BY year),
total AS (SELECT sum(coalesce(delay_minutes, 0)) AS t FROM facts)
SELECT y.year, CAST(c.d AS DOUBLE) AS delay_minutes,
       CASE WHEN t.t <> 0 THEN CAST(c.d AS DOUBLE) / CAST(t.t AS DOUBLE) END AS share,
       CASE WHEN t.t <> 0 AND c.d IS NOT NULL
            THEN CAST(CAST(round(CAST(c.d AS DECIMAL(38, 2)) * 100 / t.t, 2) AS DECIMAL(38, 2)) AS VARCHAR) || '%'
       END AS share_text
FROM years y LEFT JOIN cells c USING (year) CROSS JOIN total t
