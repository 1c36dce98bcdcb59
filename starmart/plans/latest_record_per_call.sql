-- latest record per call: reference result from the raw sources, in DuckDB SQL.
SELECT trip_id, service_date, stop_sequence, r.stop_id AS stop_id, r.arr AS arrival_time,
       r.act AS actual_arrival_time, r.pu AS pickup_type, r.dof AS drop_off_type, recorded_at, n_records
FROM (SELECT trip_id, service_date, stop_sequence,
             arg_max({'stop_id': stop_id, 'arr': arrival_time, 'act': actual_arrival_time,
                      'pu': pickup_type, 'dof': drop_off_type}, recorded_at) AS r,
             max(recorded_at) AS recorded_at, count(*) AS n_records
      FROM gtfs_stop_times GROUP BY trip_id, service_date, stop_sequence)
