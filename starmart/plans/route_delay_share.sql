-- route delay share: reference result over the facts, in DuckDB SQL.
WITH cells AS (SELECT id_route, sum(coalesce(delay_minutes, 0)) AS d FROM facts GROUP BY id_route),
total AS (SELECT sum(coalesce(delay_minutes, 0)) AS t FROM facts)
SELECT id_route, CAST(d AS DOUBLE) AS delay_minutes,
       CASE WHEN t <> 0 THEN CAST(d AS DOUBLE) / CAST(t AS DOUBLE) END AS share,
       CASE WHEN t <> 0 THEN CAST(CAST(round(CAST(d AS DECIMAL(38, 2)) * 100 / t, 2) AS DECIMAL(38, 2)) AS VARCHAR) || '%'
       END AS share_text
FROM cells CROSS JOIN total
