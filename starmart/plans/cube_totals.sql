-- cube totals: reference result over the facts, in DuckDB SQL.
SELECT year, id_route, cat AS time_of_day_category, CAST(grouping_id(year, id_route, cat) AS INTEGER) AS grouping_id,
       CAST(sum(coalesce(delay_minutes, 0)) AS DOUBLE) AS delay_minutes, count(*) AS operation_count
FROM (SELECT *, CASE WHEN id_time // 100 >= 19 THEN 'evening' WHEN id_time // 100 >= 15 THEN 'afternoon_peak'
                     WHEN id_time // 100 >= 10 THEN 'midday' WHEN id_time // 100 >= 6 THEN 'morning_peak'
                     ELSE 'night' END AS cat
      FROM facts_by_month)
GROUP BY CUBE (year, id_route, cat)
