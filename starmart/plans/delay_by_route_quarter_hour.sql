-- delay by route and quarter hour: mean delay per line in 15-minute windows of actual arrival, in DuckDB SQL.
WITH e AS (SELECT id_route, delay_minutes,
                  CAST(service_date AS TIMESTAMP) + to_seconds(actual_seconds - actual_seconds % 900) AS window_start
           FROM facts WHERE actual_seconds IS NOT NULL)
SELECT window_start, id_route, count(*) AS calls, CAST(sum(delay_minutes) AS DOUBLE) / count(delay_minutes) AS mean_delay
FROM e GROUP BY window_start, id_route
