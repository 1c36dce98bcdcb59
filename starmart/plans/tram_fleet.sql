-- tram fleet: reference result from the raw sources, in DuckDB SQL.
SELECT id_tram, v.model AS model, v.production_year AS production_year, v.last_service_date AS last_service_date
FROM tram_dim
