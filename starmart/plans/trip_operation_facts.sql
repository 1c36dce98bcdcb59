-- Trip-operation facts from the raw sources, in DuckDB SQL.
-- A list of common table expressions ending in `facts`; put WITH before it.
-- Besides the fact columns, `facts` carries the driver version's key and
-- category, the service date and the actual arrival in seconds.
tram_lines AS (
    SELECT snapshot_date,
           trim(replace(tram_id, chr(13), '')) AS id_text,
           model,
           trim(replace(production_date, chr(13), '')) AS prod_text,
           trim(replace(last_service_date, chr(13), '')) AS last_text
    FROM tram_csv
),
tram_valid AS (
    SELECT DISTINCT snapshot_date,
           try_cast(id_text AS INTEGER) AS id_tram,
           model,
           CAST(year(try_cast(prod_text AS DATE)) AS SMALLINT) AS production_year,
           try_cast(NULLIF(last_text, '') AS DATE) AS last_service_date
    FROM tram_lines
    WHERE regexp_full_match(id_text, '[+-]?[0-9]+')
      AND try_cast(id_text AS INTEGER) IS NOT NULL
      AND regexp_full_match(prod_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      AND try_cast(prod_text AS DATE) IS NOT NULL
      AND (last_text = '' OR (regexp_full_match(last_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                              AND try_cast(last_text AS DATE) IS NOT NULL))
      AND (model IS NULL OR length(model) <= 100)
),
tram_accepted AS (
    SELECT * FROM tram_valid t
    WHERE (SELECT count(*) FROM tram_valid u
           WHERE u.snapshot_date = t.snapshot_date AND u.id_tram = t.id_tram) = 1
),
tram_dim AS (
    SELECT id_tram,
           arg_max({'model': model, 'production_year': production_year, 'last_service_date': last_service_date},
                   snapshot_date) AS v
    FROM tram_accepted GROUP BY id_tram
),
malf_lines AS (
    SELECT snapshot_date,
           trim(replace(malfunction_id, chr(13), '')) AS id_text,
           type,
           NULLIF(replace(description, chr(13), ''), '') AS descr
    FROM malfunction_csv
),
malf_valid AS (
    SELECT DISTINCT snapshot_date, try_cast(id_text AS INTEGER) AS id_malfunction, type, descr
    FROM malf_lines
    WHERE regexp_full_match(id_text, '[+-]?[0-9]+')
      AND try_cast(id_text AS INTEGER) IS NOT NULL
      AND (type IS NULL OR length(type) <= 100)
      AND (descr IS NULL OR length(descr) <= 255)
),
malf_accepted AS (
    SELECT * FROM malf_valid m
    WHERE (SELECT count(*) FROM malf_valid u
           WHERE u.snapshot_date = m.snapshot_date AND u.id_malfunction = m.id_malfunction) = 1
),
malfunction_dim AS (
    SELECT id_malfunction, arg_max({'t': type, 'd': descr}, snapshot_date).t AS malfunction_type
    FROM malf_accepted GROUP BY id_malfunction
    UNION ALL
    SELECT -1, 'Brak'
    WHERE NOT EXISTS (SELECT 1 FROM malf_accepted WHERE id_malfunction = -1)
),
driver_lines AS (
    SELECT snapshot_date,
           trim(replace(driver_pesel, chr(13), '')) AS pesel,
           trim(replace(driver_name, chr(13), '')) AS name,
           trim(replace(driver_surname, chr(13), '')) AS surname,
           lower(NULLIF(trim(replace(experience_category, chr(13), '')), '')) AS category
    FROM driver_csv
),
driver_valid AS (
    SELECT DISTINCT snapshot_date, pesel, name, surname, category
    FROM driver_lines WHERE regexp_full_match(pesel, '[0-9]{11}')
),
driver_obs AS (
    SELECT * FROM driver_valid d
    WHERE (SELECT count(*) FROM driver_valid u
           WHERE u.snapshot_date = d.snapshot_date AND u.pesel = d.pesel) = 1
),
driver_flags AS (
    SELECT *,
           CASE WHEN lag(snapshot_date) OVER w IS NULL THEN 1
                WHEN lag(category) OVER w IS DISTINCT FROM category THEN 1
                ELSE 0 END AS opens
    FROM driver_obs
    WINDOW w AS (PARTITION BY pesel ORDER BY snapshot_date)
),
driver_numbered AS (
    SELECT *, sum(opens) OVER (PARTITION BY pesel ORDER BY snapshot_date ROWS UNBOUNDED PRECEDING) AS version
    FROM driver_flags
),
driver_versions AS (
    SELECT pesel AS driver_pesel,
           min(snapshot_date) AS row_effective_date,
           arg_max({'n': name, 's': surname}, snapshot_date) AS names,
           any_value(category) AS experience_category
    FROM driver_numbered GROUP BY pesel, version
),
driver_dim AS (
    SELECT driver_pesel, names.n AS driver_name, names.s AS driver_surname, experience_category,
           row_effective_date,
           lead(row_effective_date) OVER (PARTITION BY driver_pesel ORDER BY row_effective_date)
               AS row_expiration_date,
           row_effective_date = min(row_effective_date) OVER (PARTITION BY driver_pesel) AS first_version,
           CAST(row_number() OVER (ORDER BY driver_pesel, row_effective_date) AS INTEGER) AS id_driver
    FROM driver_versions
),
calls AS (
    SELECT trip_id, service_date, stop_sequence,
           arg_max({'stop_id': stop_id, 'arr': arrival_time, 'act': actual_arrival_time,
                    'pu': pickup_type, 'dof': drop_off_type}, recorded_at) AS r,
           max(recorded_at) AS recorded_at
    FROM gtfs_stop_times
    GROUP BY trip_id, service_date, stop_sequence
),
call_times AS (
    SELECT trip_id, service_date, stop_sequence, recorded_at,
           r.stop_id AS stop_id, r.pu AS pickup_type, r.dof AS drop_off_type,
           r.arr AS arrival_time, r.act AS actual_arrival_time,
           CASE WHEN regexp_full_match(r.arr, '[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]')
                THEN CAST(split_part(r.arr, ':', 1) AS INTEGER) * 3600
                     + CAST(split_part(r.arr, ':', 2) AS INTEGER) * 60
                     + CAST(split_part(r.arr, ':', 3) AS INTEGER) END AS sched,
           CASE WHEN regexp_full_match(r.act, '[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]')
                THEN CAST(split_part(r.act, ':', 1) AS INTEGER) * 3600
                     + CAST(split_part(r.act, ':', 2) AS INTEGER) * 60
                     + CAST(split_part(r.act, ':', 3) AS INTEGER) END AS actual
    FROM calls
),
call_prev AS (
    SELECT *, lag(sched) OVER (PARTITION BY trip_id, service_date ORDER BY stop_sequence) AS prev_sched
    FROM call_times
),
incident_first AS (
    SELECT trip_id, service_date, stop_sequence, min(incident_id) AS incident_id
    FROM incident_log
    WHERE malfunction_id IN (SELECT id_malfunction FROM malfunction_dim)
    GROUP BY trip_id, service_date, stop_sequence
),
incident_values AS (
    SELECT DISTINCT f.trip_id, f.service_date, f.stop_sequence,
           i.malfunction_id, i.delay_caused_minutes, i.repair_duration_minutes, i.is_on_site_repair
    FROM incident_first f JOIN incident_log i ON i.incident_id = f.incident_id
),
facts AS (
    SELECT c.trip_id AS id_trip,
           CAST(year(c.service_date) * 10000 + month(c.service_date) * 100 + day(c.service_date) AS INTEGER)
               AS id_date,
           CAST(coalesce(iv.malfunction_id, -1) AS INTEGER) AS id_malfunction,
           t.route_id AS id_route,
           c.stop_id AS id_stop,
           CAST(coalesce(dv.id_driver, -1) AS INTEGER) AS id_driver,
           CASE WHEN t.tram_id IN (SELECT id_tram FROM tram_dim) THEN t.tram_id ELSE -1 END AS id_tram,
           CAST(((c.sched % 86400) // 3600) * 100 + ((c.sched % 86400) % 3600) // 60 AS INTEGER) AS id_time,
           CAST(round(CAST(c.actual - c.sched AS DECIMAL(18, 3)) / 60, 2) AS DECIMAL(10, 2)) AS delay_minutes,
           c.stop_sequence,
           CAST(round(CAST(c.sched - c.prev_sched AS DECIMAL(18, 3)) / 60, 2) AS DECIMAL(10, 2))
               AS planned_travel_time_minutes,
           CAST(iv.delay_caused_minutes AS DECIMAL(10, 2)) AS delay_caused_minutes,
           iv.repair_duration_minutes,
           iv.is_on_site_repair,
           c.pickup_type,
           c.drop_off_type,
           dv.driver_pesel,
           dv.experience_category AS driver_category,
           c.service_date,
           c.sched AS scheduled_seconds,
           c.actual AS actual_seconds
    FROM call_prev c
    JOIN gtfs_trips t ON t.trip_id = c.trip_id
    JOIN gtfs_routes r ON r.route_id = t.route_id
    JOIN gtfs_stops s ON s.stop_id = c.stop_id
    LEFT JOIN incident_values iv
        ON iv.trip_id = c.trip_id AND iv.service_date = c.service_date AND iv.stop_sequence = c.stop_sequence
    LEFT JOIN driver_dim dv
        ON dv.driver_pesel = t.driver_pesel
       AND (c.service_date >= dv.row_effective_date OR dv.first_version)
       AND (dv.row_expiration_date IS NULL OR c.service_date < dv.row_expiration_date)
    WHERE c.service_date BETWEEN DATE '2023-01-01' AND DATE '2025-12-31'
      AND c.sched IS NOT NULL
      AND (c.actual_arrival_time IS NULL OR c.actual IS NOT NULL)
)
