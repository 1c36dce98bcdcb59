-- streamed facts: the fact columns a stop-time stream keeps, in DuckDB SQL.
SELECT id_trip, id_date, stop_sequence, id_stop, id_time, delay_minutes, planned_travel_time_minutes, id_malfunction
FROM facts
