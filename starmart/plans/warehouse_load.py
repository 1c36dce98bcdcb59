"""The warehouse load: calendar dimensions, six source dimensions, then facts.

``load_warehouse_full`` builds the star from the first snapshot into an empty
warehouse; ``load_warehouse_incremental`` applies the next snapshot and every
later record to the tables the previous load left. Each load

1. derives every table lazily from the sources and the previous state,
2. checks primary keys, foreign keys, NOT NULL and lengths, raising before
   anything is written,
3. writes the rejected source rows with their reason to ``quarantine``,
4. writes the dimensions, then the facts (partitioned by service year;
   appended, never rewritten, in an incremental load), then refreshes the
   delay summary for the years it touched,

and returns one row per warehouse table with its row count and the number of
rows rejected. Tables are versioned (see ``starmart.sources.warehouse``), so
a failed or stopped load leaves the previous tables readable, and a rerun
reaches the same tables: merges are idempotent and facts are appended only
for calls not loaded before.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.operators.calendars import build_date_dim, build_time_dim, key_year
from starmart.operators.checks import ColumnRule, column_violations, orphan_keys, repeated_keys, require_empty
from starmart.operators.keys import max_key
from starmart.plans.change_loads import (
    CATCH_UP,
    CATCH_UP_ROW,
    MARK,
    MARKS,
    MONTH,
    LoadedDimensions,
    changed_runs,
    facts_by_month,
    facts_of_runs,
    last_mark,
    months_to_load,
    next_month,
    rejected_runs,
    stage_mark,
    touched_by_month,
)
from starmart.plans.dimensions import (
    DRIVER_DIM,
    MALFUNCTION_DIM,
    ROUTE_DIM,
    STOP_DIM,
    TRAM_DIM,
    TRIP_DIM,
    apply_driver_snapshot,
    load_drivers_history,
    load_malfunctions,
    load_routes,
    load_stops,
    load_trams,
    load_trips,
)
from starmart.plans.facts import CALL, FACT_SCHEMA, build_facts, fact_table, with_surrogate_keys
from starmart.plans.loads import added_sums, as_summary, delay_summary, keyed_facts, summary_sums, sums_of
from starmart.sources.transit import SERVICE_END, SERVICE_START, SNAPSHOT_T1, SNAPSHOT_T2, TransitSources
from starmart.sources.warehouse import Staged, Warehouse, frees_intermediates, kept

TABLE_ORDER = (
    "date_dim",
    "time_dim",
    "tram_dim",
    "malfunction_dim",
    "driver_dim",
    "route_dim",
    "stop_dim",
    "trip_dim",
    "trip_operations_fact",
)

DATE_DIM = T.StructType(
    [
        T.StructField("id_date", T.IntegerType()),
        T.StructField("full_date", T.DateType()),
        T.StructField("day_of_month", T.ShortType()),
        T.StructField("month", T.ShortType()),
        T.StructField("month_name", T.StringType()),
        T.StructField("year", T.ShortType()),
        T.StructField("day_of_week", T.ShortType()),
        T.StructField("day_of_week_name", T.StringType()),
        T.StructField("is_working_day", T.BooleanType()),
        T.StructField("holiday_name", T.StringType()),
    ]
)
TIME_DIM = T.StructType(
    [
        T.StructField("id_time", T.IntegerType()),
        T.StructField("full_time", T.StringType()),
        T.StructField("hour", T.ShortType()),
        T.StructField("minute", T.ShortType()),
        T.StructField("time_of_day_category", T.StringType()),
    ]
)
FACT_ON_DISK = T.StructType(FACT_SCHEMA.fields + [T.StructField("fact_year", T.IntegerType())])
SUMMARY = T.StructType(
    [
        T.StructField("id_date", T.IntegerType()),
        T.StructField("id_route", T.LongType()),
        T.StructField("delay_minutes", T.DoubleType()),
        T.StructField("planned_travel_time_minutes", T.DoubleType()),
        T.StructField("delay_caused_minutes", T.DoubleType()),
        T.StructField("repair_duration_minutes", T.LongType()),
        T.StructField("operation_count", T.LongType()),
        T.StructField("known_delay_count", T.LongType()),
        T.StructField("on_time_count", T.LongType()),
        T.StructField("malfunction_count", T.LongType()),
        T.StructField("on_site_count", T.LongType()),
        T.StructField("summary_year", T.IntegerType()),
    ]
)
QUARANTINE = T.StructType(
    [
        T.StructField("load", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("source_key", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("source_row", T.StringType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "date_dim": DATE_DIM,
    "time_dim": TIME_DIM,
    "tram_dim": TRAM_DIM,
    "malfunction_dim": MALFUNCTION_DIM,
    "driver_dim": DRIVER_DIM,
    "route_dim": ROUTE_DIM,
    "stop_dim": STOP_DIM,
    "trip_dim": TRIP_DIM,
    "trip_operations_fact": FACT_ON_DISK,
    "delay_summary": SUMMARY,
    "quarantine": QUARANTINE,
}
PARTITIONS = {"trip_operations_fact": ["fact_year"], "delay_summary": ["summary_year"]}

PRIMARY_KEYS = {
    "date_dim": ["id_date"],
    "time_dim": ["id_time"],
    "tram_dim": ["id_tram"],
    "malfunction_dim": ["id_malfunction"],
    "driver_dim": ["id_driver"],
    "route_dim": ["id_route"],
    "stop_dim": ["id_stop"],
    "trip_dim": ["id_trip"],
    "trip_operations_fact": ["id_trip", "id_date", "stop_sequence"],
}
# Keys standing for "unknown" or "none"; a fact may carry them without a dimension row.
DEFAULT_KEYS = {"id_tram": -1, "id_driver": -1}
FOREIGN_KEYS = {
    "id_date": ("date_dim", "id_date"),
    "id_time": ("time_dim", "id_time"),
    "id_tram": ("tram_dim", "id_tram"),
    "id_malfunction": ("malfunction_dim", "id_malfunction"),
    "id_driver": ("driver_dim", "id_driver"),
    "id_route": ("route_dim", "id_route"),
    "id_stop": ("stop_dim", "id_stop"),
    "id_trip": ("trip_dim", "id_trip"),
}
# Required columns and maximum lengths of the dimensions.
DIMENSION_RULES: dict[str, list[ColumnRule]] = {
    "tram_dim": [ColumnRule("model", 100), ColumnRule("production_year")],
    "malfunction_dim": [ColumnRule("malfunction_type", 100), ColumnRule("malfunction_description", 255, nullable=True)],
    "driver_dim": [
        ColumnRule("driver_pesel", 11),
        ColumnRule("driver_name", 50),
        ColumnRule("driver_surname", 50),
        ColumnRule("experience_category", 50, nullable=True),
    ],
    "route_dim": [ColumnRule("route_short_name", 20), ColumnRule("route_long_name", 255), ColumnRule("route_color", 7, nullable=True)],
    "stop_dim": [ColumnRule("stop_name", 100), ColumnRule("stop_code", 50, nullable=True), ColumnRule("district", 100, nullable=True)],
    "trip_dim": [ColumnRule("trip_headsign", 255), ColumnRule("trip_short_name", 50, nullable=True)],
}


def as_quarantine(table: str, rejected: DataFrame, load: str = "full", also: Sequence[str] = ()) -> DataFrame:
    """Rejected source rows with the load, the table they were meant for, their key and the reason, after the columns ``also``.

    A call's key is ``trip_id|service_date|stop_sequence``; any other row's is
    its first column after the snapshot date, as the source gives it.
    """
    values = [c for c in rejected.columns if c not in ("reason", "snapshot_date", *also)]
    key = F.concat_ws("|", *CALL) if set(CALL) <= set(values) else F.col(values[0]).cast("string")
    payload = F.to_json(F.struct(*[F.col(c) for c in rejected.columns if c not in ("reason", *also)]))
    return rejected.select(
        *also,
        F.lit(load).alias("load"), F.lit(table).alias("table_name"), key.alias("source_key"), "reason",
        payload.alias("source_row"),
    )


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def check_star(tables: dict[str, DataFrame], facts: DataFrame) -> None:
    """Raise if a key repeats, a fact key dangles or a column rule fails.

    Each kind of check is one union of per-table checks, so the whole
    validation is three Spark jobs over the staged tables.
    """
    dup = _union(
        [
            repeated_keys(facts if name == "trip_operations_fact" else tables[name], keys, name)
            for name, keys in PRIMARY_KEYS.items()
        ]
    )
    require_empty(dup, "duplicate primary key")
    orphans = []
    for col, (dim, key) in FOREIGN_KEYS.items():
        refs = facts.where(F.col(col) != DEFAULT_KEYS[col]) if col in DEFAULT_KEYS else facts
        orphans.append(orphan_keys(refs, [col], tables[dim], [key], f"trip_operations_fact.{col}"))
    require_empty(_union(orphans), "fact key without a dimension row")
    broken = _union([column_violations(tables[name], name, rules) for name, rules in DIMENSION_RULES.items()])
    require_empty(broken, "column rule broken")


def summary_by_year(facts: DataFrame) -> DataFrame:
    return delay_summary(facts).withColumn("summary_year", key_year("id_date"))


def _write_checked(
    spark: SparkSession,
    wh: Warehouse,
    load: str,
    tables: dict[str, DataFrame],
    facts: DataFrame,
    rejected: dict[str, DataFrame],
    reached: _dt.datetime | None,
    existing: DataFrame | None = None,
) -> Staged:
    """Stage every table, check the staged rows, then commit them together.

    Checking what was written, rather than the lazy plans, runs each
    derivation once and cuts the lineage the checks would otherwise repeat.
    Facts, the summary of the years they touch and the rejected rows become
    visible in the same commit, so a load stopped at any point and started
    again ends with the tables of an uninterrupted one. ``load`` names the
    part of the quarantine that a rerun replaces; ``reached`` is how far it
    has read the feed.
    """
    staged = {name: wh.stage(tables[name], name) for name in TABLE_ORDER[:-1]}
    staged_fact = wh.stage(
        fact_table(facts), "trip_operations_fact", PARTITIONS["trip_operations_fact"], append=existing is not None
    )
    kind = "full" if existing is None else "incremental"
    quarantine = _union(
        [spark.createDataFrame([], QUARANTINE)] + [as_quarantine(n, d, kind) for n, d in rejected.items()]
    )
    staged_quarantine = wh.stage(quarantine, "quarantine", part=load)
    written = {name: wh.read_staged(st) for name, st in staged.items()}
    new_facts = wh.read_staged(staged_fact)
    check_star(written, new_facts.drop("fact_year"))
    summaries = stage_summaries(wh, new_facts if existing is None else existing.unionByName(new_facts), new_facts)
    wh.commit(*staged.values(), staged_fact, *summaries, staged_quarantine, stage_mark(wh, load, reached))
    return staged_quarantine


def stage_summaries(wh: Warehouse, facts: DataFrame, new_facts: DataFrame) -> list[Staged]:
    """Summaries of the years that receive facts, one version per year; other years keep theirs.

    The service years are a handful of values.
    """
    years = sorted(r[0] for r in new_facts.select("fact_year").distinct().collect())
    return [
        wh.stage(summary_by_year(facts.where(F.col("fact_year") == y)), "delay_summary", PARTITIONS["delay_summary"], part=str(y))
        for y in years
    ]


def _counts(spark: SparkSession, wh: Warehouse, staged_quarantine: Staged) -> DataFrame:
    rejected = {
        r["table_name"]: r["n"]
        for r in wh.read_staged(staged_quarantine).groupBy("table_name").agg(F.count(F.lit(1)).alias("n")).collect()
    }
    rows = [(name, wh.read_table(name).count(), int(rejected.get(name, 0))) for name in TABLE_ORDER]
    return spark.createDataFrame(rows, "table_name string, rows_written bigint, rows_quarantined bigint")


def _dimension_tables(spark, seen, trams, malfunctions, drivers, routes, stops, trips, start, end):
    return {
        "date_dim": build_date_dim(spark, start, end, seen.holidays),
        "time_dim": build_time_dim(spark),
        "tram_dim": trams.rows,
        "malfunction_dim": malfunctions.rows,
        "driver_dim": drivers.rows,
        "route_dim": routes.rows,
        "stop_dim": stops.rows,
        "trip_dim": trips.rows,
    }


def _rejected(trams, malfunctions, drivers, routes, stops, trips, rejected_calls) -> dict[str, DataFrame]:
    return {
        "tram_dim": trams.rejected,
        "malfunction_dim": malfunctions.rejected,
        "driver_dim": drivers.rejected,
        "route_dim": routes.rejected,
        "stop_dim": stops.rejected,
        "trip_dim": trips.rejected,
        "trip_operations_fact": rejected_calls,
    }


@frees_intermediates
def load_warehouse_full(
    spark: SparkSession,
    src: TransitSources,
    root: str,
    snapshot: _dt.date = SNAPSHOT_T1,
    recorded_before: _dt.date | None = SNAPSHOT_T2,
    start: _dt.date = SERVICE_START,
    end: _dt.date = SERVICE_END,
) -> DataFrame:
    """First load into an empty warehouse at ``root`` from snapshot ``snapshot``.

    Only stop-time and incident records that reached the source before
    ``recorded_before`` are loaded.
    """
    wh = Warehouse(spark, root)
    seen = src.as_of_snapshot(snapshot, recorded_before)
    wh.reset_tables(SCHEMAS, PARTITIONS)

    trams = load_trams(seen.tram_file)
    malfunctions = load_malfunctions(seen.malfunction_file)
    drivers = load_drivers_history(seen.driver_file)
    routes, stops, trips = load_routes(seen.routes), load_stops(seen.stops), load_trips(seen.trips)
    tables = _dimension_tables(spark, seen, trams, malfunctions, drivers, routes, stops, trips, start, end)
    built = build_facts(
        seen.stop_times, trips.accepted, routes.accepted, stops.accepted, seen.incidents,
        trams.rows, malfunctions.rows, drivers.rows, start, end, store=True,
    )
    rejected = _rejected(trams, malfunctions, drivers, routes, stops, trips, built.rejected_calls)
    reached = _dt.datetime.combine(recorded_before, _dt.time()) if recorded_before else _last_arrival(seen)
    staged_quarantine = _write_checked(spark, wh, "full", tables, keyed_facts(built.facts), rejected, reached)
    return _counts(spark, wh, staged_quarantine)


def _last_arrival(src: TransitSources) -> _dt.datetime | None:
    return src.stop_times.agg(F.max("recorded_at")).first()[0]


def _merged_dimensions(wh: Warehouse, seen: TransitSources, snapshot: _dt.date):
    """The stored dimensions with snapshot ``snapshot`` and the schedule applied."""
    return (
        load_trams(seen.tram_file, wh.read_table("tram_dim")),
        load_malfunctions(seen.malfunction_file, wh.read_table("malfunction_dim")),
        apply_driver_snapshot(wh.read_table("driver_dim"), seen.driver_file, snapshot),
        load_routes(seen.routes, wh.read_table("route_dim")),
        load_stops(seen.stops, wh.read_table("stop_dim")),
        load_trips(seen.trips, wh.read_table("trip_dim")),
    )


@frees_intermediates
def load_warehouse_incremental(
    spark: SparkSession,
    src: TransitSources,
    root: str,
    snapshot: _dt.date = SNAPSHOT_T2,
    start: _dt.date = SERVICE_START,
    end: _dt.date = SERVICE_END,
) -> DataFrame:
    """Apply snapshot ``snapshot`` and every record so far to the warehouse at ``root``.

    Only trip runs with records that no load has read, or with calls that an
    earlier load rejected, are derived.
    """
    wh = Warehouse(spark, root)
    seen = src.as_of_snapshot(snapshot, None)
    loaded = _merged_dimensions(wh, seen, snapshot)
    trams, malfunctions, drivers, routes, stops, trips = loaded
    tables = _dimension_tables(spark, seen, *loaded, start, end)
    reached = _last_arrival(seen)
    changed = changed_runs(seen.stop_times, last_mark(wh), rejected_runs(wh))
    existing = wh.read_table("trip_operations_fact", FACT_ON_DISK)
    built = facts_of_runs(
        seen, changed, trips.accepted, routes.accepted, stops.accepted, trams.rows, malfunctions.rows, drivers.rows, existing, start, end
    )
    appended = keyed_facts(built.facts, after=max_key(existing, "trip_operations_id"))
    rejected = _rejected(*loaded, built.rejected_calls)
    # Appended keys are new by construction, so only the batch is checked.
    staged_quarantine = _write_checked(
        spark, wh, f"incremental {snapshot.isoformat()}", tables, appended, rejected, reached, existing
    )
    return _counts(spark, wh, staged_quarantine)


@frees_intermediates
def catch_up(
    spark: SparkSession, src: TransitSources, root: str, snapshot: _dt.date = SNAPSHOT_T2,
    start: _dt.date = SERVICE_START, end: _dt.date = SERVICE_END,
) -> DataFrame:
    """Apply snapshot ``snapshot``, then load the records since the last mark month by month of their arrival.

    Each load sees what had arrived by the end of its month, derives the trip
    runs that its new records touch and appends the calls not stored yet. What
    they have in common, dealing the feed and writing the tables, is done once
    for all months. The facts of a month, summaries, rejected calls and the mark
    become visible in one commit, so a stopped series goes on where it ended and
    a repeated one changes nothing.
    Returns one row per load so far.
    """
    wh = Warehouse(spark, root)
    seen = src.as_of_snapshot(snapshot, None)
    loaded = _merged_dimensions(wh, seen, snapshot)
    tables = _dimension_tables(spark, seen, *loaded, start, end)
    rejected = _rejected(*loaded, spark.createDataFrame([], "trip_id bigint, reason string"))
    bad = _union([as_quarantine(n, d, "incremental") for n, d in rejected.items() if n != "trip_operations_fact"])
    wh.commit(
        *[wh.stage(rows, name) for name, rows in tables.items()],
        wh.stage(bad, "quarantine", part=f"dimensions {snapshot.isoformat()}"),
    )
    mark = last_mark(wh)
    months = months_to_load(src.stop_times, mark.date() if mark else start)
    if months:
        *_, routes, stops, trips = loaded
        dims = LoadedDimensions.stored(wh, trips, routes, stops)
        facts, beside = _stage_months(wh, src.recorded_before(next_month(months[-1])), dims, months, start, end)
        for month in months:
            _load_month(wh, facts, beside, month)
    return wh.read_table(CATCH_UP) if wh.exists(CATCH_UP) else spark.createDataFrame([], CATCH_UP_ROW)


def _stage_months(
    wh: Warehouse, known: TransitSources, dims: LoadedDimensions, months: list[_dt.date], start: _dt.date, end: _dt.date
) -> tuple[dict[_dt.date, Staged], dict[_dt.date, list[Staged]]]:
    """The facts that each month appends, and all that becomes visible with them.

    The tables of all months are written together, each month in folders of its own.
    """
    spark, fact = wh.spark, "trip_operations_fact"
    touched = touched_by_month(known.stop_times, months[0])
    existing = wh.read_table(fact, FACT_ON_DISK)
    built = facts_by_month(known, touched, dims, existing, start, end)
    keyed = with_surrogate_keys(built.facts, after=max_key(existing, "trip_operations_id"))
    facts = wh.stage_apart(fact_table(keyed, [MONTH]), fact, [MONTH], PARTITIONS[fact])

    runs = {m: (records, n) for m, records, n in touched.groupBy(MONTH).agg(F.sum("records"), F.count("*")).collect()}
    sums = kept(summary_sums(built.core, [MONTH]), "monthly-sums")
    added = {m: (n, delay) for m, n, delay in sums.groupBy(MONTH).agg(F.sum("operation_count"), F.sum("delay_minutes")).collect()}
    history, stored = [], existing.count()
    for month in months:
        n, delay = added.get(month, (0, 0))
        stored += n
        history.append((month, month, *runs[month], n, float(delay), stored))
    marks = [(m, f"month {m.isoformat()}", _dt.datetime.combine(next_month(m), _dt.time())) for m in months]

    def name(month: _dt.date, *_) -> str:
        return f"month {month.isoformat()}"

    rejected = as_quarantine(fact, built.rejected_calls, "incremental", [MONTH])
    parts = [
        wh.stage_apart(summaries_by_month(wh, sums), "delay_summary", [MONTH, "year"], PARTITIONS["delay_summary"], part=lambda _, y: str(y)),
        wh.stage_apart(rejected, "quarantine", [MONTH], part=name),
        wh.stage_apart(spark.createDataFrame(history, f"month date, {CATCH_UP_ROW}"), CATCH_UP, ["month"], part=name),
        wh.stage_apart(spark.createDataFrame(marks, T.StructType([T.StructField("month", T.DateType()), *MARK])), MARKS, ["month"], part=name),
    ]
    beside = {month: [st for part in parts for values, st in part.items() if values[0] == month] for month in months}
    return {month: st for (month,), st in facts.items()}, beside


def summaries_by_month(wh: Warehouse, sums: DataFrame) -> DataFrame:
    """The delay summary as it stands after each month, for the years in which the month adds facts.

    ``sums`` are those of the facts that the months add. Stored facts are not read again.
    """
    year = key_year("id_date").alias("year")
    touched = sums.select(F.col(MONTH).alias("_after"), year).distinct()
    before = sums_of(wh.read_table("delay_summary", SUMMARY)).withColumnRenamed("summary_year", "year")
    every = before.unionByName(sums.select("*", year), allowMissingColumns=True)
    known = every.join(F.broadcast(touched), "year").where(F.coalesce(F.col(MONTH) <= F.col("_after"), F.lit(True))).drop(MONTH)
    after = added_sums(known.withColumnRenamed("_after", MONTH), [MONTH, "year"])
    return as_summary(after, [MONTH, "year"]).withColumn("summary_year", F.col("year"))


def _load_month(wh: Warehouse, facts: dict[_dt.date, Staged], beside: dict[_dt.date, list[Staged]], month: _dt.date) -> None:
    """Make one month's load visible: its facts, if any, summaries, rejected calls, history and mark."""
    wh.commit(*[facts[month]] * (month in facts), *beside[month])
