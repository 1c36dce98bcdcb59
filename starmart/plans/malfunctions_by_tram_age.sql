-- malfunctions by tram age: reference result over the facts, in DuckDB SQL.
WITH f AS (SELECT facts.*, t.v.production_year AS production_year FROM facts
           LEFT JOIN tram_dim t ON t.id_tram = facts.id_tram),
banded AS (SELECT *, CASE WHEN id_tram = -1 OR production_year IS NULL THEN 'unknown'
                          WHEN year(service_date) - production_year < 10 THEN '0-9'
                          WHEN year(service_date) - production_year < 20 THEN '10-19'
                          WHEN year(service_date) - production_year < 30 THEN '20-29'
                          ELSE '30+' END AS age_band FROM f)
SELECT age_band, count(*) AS operation_count, count(*) FILTER (WHERE id_malfunction <> -1) AS malfunction_count,
       1000.0 * count(*) FILTER (WHERE id_malfunction <> -1) / count(*) AS per_1000
FROM banded GROUP BY age_band
