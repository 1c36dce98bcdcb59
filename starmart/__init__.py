"""starmart: load and analyse star-schema warehouses with PySpark DataFrames.

The package is organised by role:

* ``sources``   -- reading staged delimited files, relational extracts and
  versioned warehouse tables;
* ``functions`` -- column expressions used while cleaning and deriving values;
* ``operators`` -- reusable warehouse operators (type 1 and type 2 merges,
  surrogate keys, integrity checks, calendars, OLAP navigation);
* ``plans``     -- the tram-operations model built from those operators: the
  dimension and fact loads, the full and incremental warehouse jobs and the
  analytical reports;
* ``streaming`` -- Structured Streaming jobs that keep facts and summaries
  current while records arrive.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
