-- trip end delay: reference result over the facts, in DuckDB SQL.
SELECT id_trip, id_date, max(stop_sequence) AS last_stop_sequence,
       arg_max({'d': delay_minutes}, stop_sequence).d AS end_delay_minutes
FROM facts GROUP BY id_trip, id_date
