-- driver history versions: reference result from the raw sources, in DuckDB SQL.
SELECT driver_pesel, experience_category, row_effective_date, row_expiration_date,
       row_expiration_date IS NULL AS is_current
FROM driver_dim
