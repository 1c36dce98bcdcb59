-- repair time by model: reference result over the facts, in DuckDB SQL.
SELECT t.v.model AS model, count(*) AS malfunction_count,
       CAST(sum(coalesce(f.repair_duration_minutes, 0)) AS BIGINT) AS repair_duration_minutes,
       CAST(sum(coalesce(f.repair_duration_minutes, 0)) AS DOUBLE) / nullif(count(f.repair_duration_minutes), 0)
           AS avg_repair
FROM facts f JOIN tram_dim t ON t.id_tram = f.id_tram
WHERE f.id_malfunction <> -1 AND f.id_tram <> -1
GROUP BY 1
