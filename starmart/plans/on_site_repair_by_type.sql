-- on site repair by type: reference result over the facts, in DuckDB SQL.
SELECT d.malfunction_type, count(*) AS malfunction_count,
       count(*) FILTER (WHERE coalesce(f.is_on_site_repair, false)) AS on_site_count,
       100.0 * count(*) FILTER (WHERE coalesce(f.is_on_site_repair, false)) / count(*) AS on_site_repair_pct
FROM facts f JOIN malfunction_dim d USING (id_malfunction) WHERE f.id_malfunction <> -1
GROUP BY d.malfunction_type
