-- calendar rollup: reference result over the facts, in DuckDB SQL.
SELECT CASE grouping_id(year, month, dom) WHEN 7 THEN 'all' WHEN 3 THEN 'year' WHEN 1 THEN 'month' ELSE 'day' END
           AS level,
       year, month, dom AS day_of_month,
       CAST(sum(coalesce(delay_minutes, 0)) AS DOUBLE) AS delay_minutes, count(*) AS operation_count
FROM (SELECT *, CAST(id_date % 100 AS INTEGER) AS dom FROM facts_by_month)
GROUP BY ROLLUP (year, month, dom)
