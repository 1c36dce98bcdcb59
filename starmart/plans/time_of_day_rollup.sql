-- time of day rollup: reference result over the facts, in DuckDB SQL.
SELECT CASE grouping_id(cat, hour) WHEN 3 THEN 'all' WHEN 1 THEN 'category' ELSE 'hour' END AS level,
       cat AS time_of_day_category, hour,
       CAST(sum(coalesce(delay_minutes, 0)) AS DOUBLE) AS delay_minutes, count(*) AS operation_count
FROM (SELECT *, CAST(id_time // 100 AS INTEGER) AS hour,
             CASE WHEN id_time // 100 >= 19 THEN 'evening' WHEN id_time // 100 >= 15 THEN 'afternoon_peak'
                  WHEN id_time // 100 >= 10 THEN 'midday' WHEN id_time // 100 >= 6 THEN 'morning_peak'
                  ELSE 'night' END AS cat
      FROM facts)
GROUP BY ROLLUP (cat, hour)
