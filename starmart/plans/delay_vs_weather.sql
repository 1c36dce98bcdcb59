-- delay vs weather: reference result over the facts, in DuckDB SQL.
WITH obs AS (SELECT full_date, district, min(lower(trim(weather_condition))) AS cond
             FROM daily_weather GROUP BY full_date, district),
f AS (SELECT facts.*, coalesce(o.cond, 'unknown') AS weather_condition
      FROM facts LEFT JOIN gtfs_stops s ON s.stop_id = facts.id_stop
      LEFT JOIN obs o ON o.full_date = facts.service_date AND o.district = s.district)
SELECT weather_condition, count(*) AS operation_count,
       CAST(sum(coalesce(delay_minutes, 0)) AS DOUBLE) AS delay_minutes,
       CAST(sum(coalesce(delay_minutes, 0)) AS DOUBLE) / count(*) AS avg_delay,
       100.0 * count(*) FILTER (WHERE delay_minutes <= 3) / nullif(count(delay_minutes), 0) AS punctuality_pct
FROM f GROUP BY weather_condition
