-- tram snapshot match: reference result from the raw sources, in DuckDB SQL.
WITH t1 AS (SELECT * FROM tram_accepted WHERE snapshot_date = DATE '2023-01-01'),
t2 AS (SELECT * FROM tram_accepted WHERE snapshot_date = DATE '2024-07-01')
SELECT coalesce(t1.id_tram, t2.id_tram) AS id_tram,
       CASE WHEN t1.id_tram IS NOT NULL AND t2.id_tram IS NOT NULL THEN 'matched'
            WHEN t2.id_tram IS NOT NULL THEN 'source_only' ELSE 'target_only' END AS status,
       CASE WHEN t1.id_tram IS NOT NULL AND t2.id_tram IS NOT NULL
            THEN t1.model IS DISTINCT FROM t2.model OR t1.production_year IS DISTINCT FROM t2.production_year
                 OR t1.last_service_date IS DISTINCT FROM t2.last_service_date END AS changed
FROM t1 FULL OUTER JOIN t2 ON t1.id_tram = t2.id_tram
