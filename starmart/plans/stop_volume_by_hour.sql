-- stop volume by hour: reference result over the facts, in DuckDB SQL.
SELECT id_stop, CAST(id_time // 100 AS INTEGER) AS hour, count(*) AS operation_count,
       CAST(sum(coalesce(delay_minutes, 0)) AS DOUBLE) AS delay_minutes
FROM facts GROUP BY 1, 2
