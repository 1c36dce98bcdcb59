-- driver version per run: reference result from the raw sources, in DuckDB SQL.
WITH runs AS (SELECT DISTINCT s.trip_id, s.service_date, t.driver_pesel
              FROM gtfs_stop_times s JOIN gtfs_trips t ON t.trip_id = s.trip_id)
SELECT r.trip_id, r.service_date, d.driver_pesel, d.experience_category, d.row_effective_date
FROM runs r LEFT JOIN driver_dim d
  ON d.driver_pesel = r.driver_pesel
 AND (r.service_date >= d.row_effective_date OR d.first_version)
 AND (d.row_expiration_date IS NULL OR r.service_date < d.row_expiration_date)
