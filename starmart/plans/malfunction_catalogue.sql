-- malfunction catalogue: reference result from the raw sources, in DuckDB SQL.
SELECT id_malfunction, arg_max({'t': type, 'd': descr}, snapshot_date).t AS malfunction_type,
       arg_max({'t': type, 'd': descr}, snapshot_date).d AS malfunction_description,
       false AS on_site_repair_possible
FROM malf_accepted GROUP BY id_malfunction
UNION ALL
SELECT -1, 'Brak', 'Brak awarii', false WHERE NOT EXISTS (SELECT 1 FROM malf_accepted WHERE id_malfunction = -1)
