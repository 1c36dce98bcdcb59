-- repeat malfunction trams: reference result over the facts, in DuckDB SQL.
WITH m AS (SELECT id_tram, service_date,
                  lag(service_date) OVER (PARTITION BY id_tram ORDER BY id_date, id_trip, stop_sequence) AS prev
           FROM facts WHERE id_malfunction <> -1 AND id_tram <> -1),
g AS (SELECT id_tram, count(*) AS malfunction_count,
             count(*) FILTER (WHERE prev IS NOT NULL AND service_date - prev <= 30) AS repeat_count,
             min(service_date) AS first_date, max(service_date) AS last_date
      FROM m GROUP BY id_tram)
SELECT * FROM g WHERE repeat_count > 0
