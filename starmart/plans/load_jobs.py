"""Load, audit and warehouse jobs over the raw sources in ``folder``.

Each job takes ``(spark, folder)`` and returns a DataFrame. Loads write their
table, and the source rows they reject with the reason, to a warehouse in a
fresh folder under the shared checkpoint folder (``spark.checkpoint.dir``), and
return the rows read back from it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.calendars import build_date_dim as calendar_dim
from starmart.operators.calendars import key_year
from starmart.operators.checks import require_empty
from starmart.operators.clustering import clustered
from starmart.operators.keys import max_key
from starmart.plans import audits, loads, reports
from starmart.plans.corrections import correct_facts
from starmart.plans.daily_sketches import daily_sketches, distribution_rollup
from starmart.plans.dimensions import (
    DRIVER_DIM,
    DRIVER_RAW,
    MALFUNCTION_RAW,
    TRAM_RAW,
    accept_driver_lines,
    apply_driver_snapshot,
    load_drivers_history as driver_history,
    load_malfunctions as malfunction_catalogue,
    load_routes as route_lines,
    load_stops as stop_platforms,
    load_trams as tram_fleet,
    load_trips as scheduled_trips,
)
from starmart.plans.driver_observations import add_observations, history_of, history_problems, observed_versions
from starmart.plans.facts import FACT_COLUMNS, build_facts, fact_table, latest_records, quarantine_records
from starmart.plans.facts import multi_incident_calls as calls_with_several_incidents
from starmart.plans.knock_on import knock_on_delay as split_delay
from starmart.plans.star import TransitStar, star_from_folder
from starmart.plans.warehouse_load import PARTITIONS, as_quarantine, summary_by_year
from starmart.plans.warehouse_load import catch_up
from starmart.plans.warehouse_load import load_warehouse_full as full_load
from starmart.plans.warehouse_load import load_warehouse_incremental as incremental_load
from starmart.sources.files import read_delimited
from starmart.sources.transit import (
    SERVICE_END,
    SERVICE_START,
    SNAPSHOT_T1,
    SNAPSHOT_T2,
    TransitSources,
    read_driver_history,
    read_transit_sources,
)
from starmart.sources.warehouse import Warehouse, frees_intermediates, fresh_folder, kept

# The columns of a fact that the daily summaries read.
SUMMARIZED = [
    "id_trip", "id_date", "id_route", "delay_minutes", "planned_travel_time_minutes", "delay_caused_minutes",
    "repair_duration_minutes", "id_malfunction", "is_on_site_repair",
]


def _new_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, fresh_folder(spark, "warehouse"))


def store(
    wh: Warehouse, table: str, rows: DataFrame, rejected: DataFrame | None = None, part: str | None = None
) -> DataFrame:
    """Write a table and its rejected source rows in one commit; the table as it then reads.

    The rejected rows replace those last stored as ``part`` of the quarantine (the table's own, by default).
    """
    staged = [wh.stage(rows, table, PARTITIONS.get(table, ()))]
    if rejected is not None:
        staged.append(wh.stage(as_quarantine(table, rejected), "quarantine", part=part or table))
    wh.commit(*staged)
    return wh.read_table(table).select(*rows.columns)


def _facts(src: TransitSources, store: bool = False, loaded: DataFrame | None = None):
    trams = tram_fleet(src.tram_file).rows
    malfunctions = malfunction_catalogue(src.malfunction_file).rows
    drivers = driver_history(src.driver_file).rows
    return build_facts(
        src.stop_times, src.trips, src.routes, src.stops, src.incidents, trams, malfunctions, drivers,
        SERVICE_START, SERVICE_END, store, loaded,
    )


# -- dimensions ---------------------------------------------------------------


def load_trams(spark: SparkSession, folder: str) -> DataFrame:
    loaded = tram_fleet(read_transit_sources(spark, folder).tram_file)
    return store(_new_warehouse(spark), "tram_dim", loaded.rows, loaded.rejected)


def load_malfunctions(spark: SparkSession, folder: str) -> DataFrame:
    loaded = malfunction_catalogue(read_transit_sources(spark, folder).malfunction_file)
    return store(_new_warehouse(spark), "malfunction_dim", loaded.rows, loaded.rejected)


def load_drivers_history(spark: SparkSession, folder: str) -> DataFrame:
    loaded = driver_history(read_transit_sources(spark, folder).driver_file)
    return store(_new_warehouse(spark), "driver_dim", loaded.rows, loaded.rejected)


def load_routes(spark: SparkSession, folder: str) -> DataFrame:
    loaded = route_lines(read_transit_sources(spark, folder).routes)
    return store(_new_warehouse(spark), "route_dim", loaded.rows, loaded.rejected)


def load_stops(spark: SparkSession, folder: str) -> DataFrame:
    loaded = stop_platforms(read_transit_sources(spark, folder).stops)
    return store(_new_warehouse(spark), "stop_dim", loaded.rows, loaded.rejected)


def load_trips(spark: SparkSession, folder: str) -> DataFrame:
    loaded = scheduled_trips(read_transit_sources(spark, folder).trips)
    return store(_new_warehouse(spark), "trip_dim", loaded.rows, loaded.rejected)


def load_dimension_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load the tram, malfunction and driver dimensions from delimited files, one snapshot after the other.

    ``folder`` holds ``<snapshot date>/trams``, ``malfunctions`` and ``drivers``,
    each with a header line. Every snapshot refills the staging tables, and the
    dimensions are merged from those. Returns the rows of all three tables.
    """
    wh = _new_warehouse(spark)
    drivers = spark.createDataFrame([], DRIVER_DIM)
    trams = malfunctions = None
    for day in (SNAPSHOT_T1, SNAPSHOT_T2):

        def staged(name: str, columns: list[str]) -> DataFrame:
            lines = read_delimited(spark, f"{folder}/{day}/{name}", columns)
            return store(wh, f"staged_{name}", lines.withColumn("snapshot_date", F.lit(day)))

        loaded = tram_fleet(staged("trams", TRAM_RAW), trams)
        trams = store(wh, "tram_dim", loaded.rows, loaded.rejected, f"tram_dim {day}")
        loaded = malfunction_catalogue(staged("malfunctions", MALFUNCTION_RAW), malfunctions)
        malfunctions = store(wh, "malfunction_dim", loaded.rows, loaded.rejected, f"malfunction_dim {day}")
        loaded = apply_driver_snapshot(drivers, staged("drivers", DRIVER_RAW), day)
        drivers = store(wh, "driver_dim", loaded.rows, loaded.rejected, f"driver_dim {day}")
    tables = {"tram_dim": trams, "malfunction_dim": malfunctions, "driver_dim": drivers.drop("id_driver")}
    named = [rows.select(F.lit(name).alias("table_name"), "*") for name, rows in tables.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), named)


def build_date_dim(spark: SparkSession, folder: str) -> DataFrame:
    src = read_transit_sources(spark, folder)
    return store(_new_warehouse(spark), "date_dim", calendar_dim(spark, SERVICE_START, SERVICE_END, src.holidays))


def replay_driver_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return loads.replay_driver_snapshots(read_transit_sources(spark, folder).driver_file)


def late_driver_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """The stored driver history with the older snapshots of the driver file merged in."""
    wh, stored = _new_warehouse(spark), read_driver_history(spark, folder)
    problems = store(wh, "history_problems", history_problems(stored))
    accepted, rejected = accept_driver_lines(read_transit_sources(spark, folder).driver_file)
    arrived = accepted.withColumnRenamed("snapshot_date", "observed_on")
    seen = store(wh, "driver_observations", add_observations(observed_versions(stored, problems), arrived))
    history = store(wh, "driver_dim", history_of(seen), rejected)
    damaged = problems.select("driver_pesel").distinct().withColumn("damaged", F.lit(True))
    known = stored.select("driver_pesel").distinct().join(damaged, "driver_pesel", "left").select(
        "driver_pesel", F.when(F.col("damaged"), "damaged").otherwise("sound").alias("stored_history")
    )
    return history.drop("id_driver").join(known, "driver_pesel", "left").select(
        "driver_pesel", "driver_name", "driver_surname", "experience_category", "row_effective_date", "row_expiration_date",
        "is_current", F.coalesce("stored_history", F.lit("none")).alias("stored_history"),
    )


def resolve_driver_version(spark: SparkSession, folder: str) -> DataFrame:
    src = read_transit_sources(spark, folder)
    return loads.resolve_driver_version(src.stop_times, src.trips, driver_history(src.driver_file).rows)


def match_tram_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return audits.match_tram_snapshots(read_transit_sources(spark, folder).tram_file)


def driver_history_integrity(spark: SparkSession, folder: str) -> DataFrame:
    return audits.driver_history_integrity(driver_history(read_transit_sources(spark, folder).driver_file).rows)


# -- the feed -----------------------------------------------------------------


def dedupe_realized_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return latest_records(read_transit_sources(spark, folder).stop_times)


def quarantine_bad_stop_times(spark: SparkSession, folder: str) -> DataFrame:
    src = read_transit_sources(spark, folder)
    bad = quarantine_records(src.stop_times, src.trips, src.routes, src.stops, SERVICE_START, SERVICE_END)
    return store(_new_warehouse(spark), "rejected_stop_times", bad)


def stop_time_profile(spark: SparkSession, folder: str) -> DataFrame:
    return audits.stop_time_profile(read_transit_sources(spark, folder).stop_times)


def late_records_audit(spark: SparkSession, folder: str) -> DataFrame:
    return audits.late_records_audit(read_transit_sources(spark, folder).stop_times)


def incident_call_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    src = read_transit_sources(spark, folder)
    return audits.incident_call_conflicts(
        src.incidents, src.stop_times, malfunction_catalogue(src.malfunction_file).rows
    )


# -- integrity ----------------------------------------------------------------


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    return audits.duplicate_source_keys(read_transit_sources(spark, folder))


def orphan_keys(spark: SparkSession, folder: str) -> DataFrame:
    return audits.orphan_source_keys(read_transit_sources(spark, folder))


def column_violations(spark: SparkSession, folder: str) -> DataFrame:
    return audits.source_column_violations(read_transit_sources(spark, folder))


# -- facts and summaries ---------------------------------------------------------


def load_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Facts by service year, with the calls that were rejected or had several incidents beside them."""
    src, wh = read_transit_sources(spark, folder), _new_warehouse(spark)
    built = _facts(src, store=True)
    facts = store(wh, "trip_operations_fact", fact_table(loads.keyed_facts(built.facts)), built.rejected_calls)
    malfunctions = malfunction_catalogue(src.malfunction_file).rows
    store(wh, "multi_incident_calls", calls_with_several_incidents(facts, src.incidents, malfunctions))
    return facts.select(*FACT_COLUMNS)


def stored_slice_summary(
    spark: SparkSession, folder: str, year: int = 2024, route_short_name: str = "1", id_stop: int = 10007
) -> DataFrame:
    """All measures of one year, line and stop, from facts stored so that the scan skips most others.

    The facts lie in order of route, stop and date alike. The route ids of the
    line, a few values, are looked up first, as only plain values reach the scan.
    """
    wh = _new_warehouse(spark)
    star = star_from_folder(spark, folder)
    # No measure reads the call's seconds, so they are neither ordered nor stored.
    measured = star.core_facts.drop("scheduled_seconds", "actual_seconds")
    facts = kept(measured.withColumn("fact_year", key_year("id_date")), "facts-to-order")
    by_year = PARTITIONS["trip_operations_fact"]
    wh.write_table(clustered(facts, ["id_route", "id_stop", "id_date"], within=by_year), "ordered_facts", by_year)
    line = [r[0] for r in star.routes.where(F.col("route_short_name") == route_short_name).select("id_route").collect()]
    near = wh.read_table("ordered_facts").where((F.col("fact_year") == year) & F.col("id_route").isin(line))
    return reports.filtered_summary(TransitStar(facts=near, routes=star.routes), year, route_short_name, id_stop)


def multi_incident_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Calls with several incidents, and what their facts leave out."""
    src = read_transit_sources(spark, folder)
    return calls_with_several_incidents(_facts(src).core, src.incidents, malfunction_catalogue(src.malfunction_file).rows)


@frees_intermediates
def _append_second_batch(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """A fact table of the records before the second snapshot, and the rows that a load of all records appends to it."""
    src, wh = read_transit_sources(spark, folder), _new_warehouse(spark)
    first = fact_table(loads.keyed_facts(_facts(src.recorded_before(SNAPSHOT_T2), store=True).facts))
    existing = store(wh, "trip_operations_fact", first)
    new = fact_table(loads.keyed_facts(_facts(src, store=True, loaded=existing).facts, after=max_key(existing, "trip_operations_id")))
    staged = wh.stage(new, "trip_operations_fact", PARTITIONS["trip_operations_fact"], append=True)
    wh.commit(staged)
    return existing.select(*FACT_COLUMNS), wh.read_staged(staged).select(*FACT_COLUMNS)


def append_new_facts(spark: SparkSession, folder: str) -> DataFrame:
    return _append_second_batch(spark, folder)[1]


def assign_surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    existing, appended = _append_second_batch(spark, folder)
    cols = ["id_trip", "id_date", "stop_sequence", "trip_operations_id"]
    return existing.select(*cols, F.lit("existing").alias("batch")).unionByName(
        appended.select(*cols, F.lit("appended").alias("batch"))
    )


def refresh_delay_summary(spark: SparkSession, folder: str) -> DataFrame:
    summary = summary_by_year(_facts(read_transit_sources(spark, folder)).core)
    return store(_new_warehouse(spark), "delay_summary", summary).drop("summary_year")


def delay_distribution_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct trips and delay quantiles at every calendar level, from sketches stored beside the delay summary."""
    wh = _new_warehouse(spark)
    facts = kept(_facts(read_transit_sources(spark, folder)).core.select(*SUMMARIZED), "summarized-facts")
    tables = {"delay_summary": summary_by_year(facts), "daily_distribution": daily_sketches(facts)}
    wh.commit(*[wh.stage(rows, name, PARTITIONS.get(name, ())) for name, rows in tables.items()])
    return distribution_rollup(wh.read_table("daily_distribution"))


def knock_on_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Each call's delay split into inherited, own and other delay."""
    return split_delay(_facts(read_transit_sources(spark, folder)).facts)


def reports_from_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The monthly and yearly delay reports, answered from the stored summary."""
    return reports.reports_from_summary(refresh_delay_summary(spark, folder), SERVICE_START, SERVICE_END)


def rollup_from_summary(spark: SparkSession, folder: str) -> DataFrame:
    summary = loads.delay_summary(_facts(read_transit_sources(spark, folder)).core)
    return loads.rollup_from_summary(summary)


# -- warehouse loads ----------------------------------------------------------


def load_warehouse_full(spark: SparkSession, folder: str) -> DataFrame:
    root = fresh_folder(spark, "warehouse")
    return full_load(spark, read_transit_sources(spark, folder), root)


def load_warehouse_incremental(spark: SparkSession, folder: str) -> DataFrame:
    root = fresh_folder(spark, "warehouse")
    src = read_transit_sources(spark, folder)
    full_load(spark, src, root)
    return incremental_load(spark, src, root)


def catch_up_loads(spark: SparkSession, folder: str) -> DataFrame:
    """One incremental load for each month since the full load, and what each appended."""
    root = fresh_folder(spark, "warehouse")
    src = read_transit_sources(spark, folder)
    full_load(spark, src, root)
    return catch_up(spark, src, root)


def correct_stored_facts(spark: SparkSession, folder: str) -> DataFrame:
    """What changes per month when the facts of the monthly loads are corrected by all records."""
    root = fresh_folder(spark, "warehouse")
    src = read_transit_sources(spark, folder)
    full_load(spark, src, root)
    catch_up(spark, src, root)
    return correct_facts(spark, src, root)


def quarantine_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every source row that the full and the incremental load rejected, as the loads stored them."""
    root = fresh_folder(spark, "warehouse")
    src = read_transit_sources(spark, folder)
    full_load(spark, src, root)
    incremental_load(spark, src, root)
    return Warehouse(spark, root).read_table("quarantine")


def fact_drift_after_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Facts that append-only loading left behind a full rebuild, to decide when a reload is due."""
    wh = _new_warehouse(spark)
    src = read_transit_sources(spark, folder)
    full_load(spark, src, wh.root)
    incremental_load(spark, src, wh.root)
    return audits.fact_drift(wh.read_table("trip_operations_fact"), _facts(src).facts)


def delay_summary_after_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """The stored summary after the incremental load, with the years which that load rebuilt.

    Raises if the summary differs from the stored facts.
    """
    wh = _new_warehouse(spark)
    src = read_transit_sources(spark, folder)
    full_load(spark, src, wh.root)
    before = wh.read_table("trip_operations_fact").groupBy("fact_year").agg(F.count("*").alias("earlier"))
    incremental_load(spark, src, wh.root)
    facts, summary = wh.read_table("trip_operations_fact"), wh.read_table("delay_summary")
    require_empty(summary_by_year(facts).exceptAll(summary), "delay summary differs from the stored facts")
    years = facts.groupBy("fact_year").agg(F.count("*").alias("now")).join(before, "fact_year", "left")
    rebuilt = years.select(
        F.col("fact_year").alias("summary_year"), (F.col("now") > F.coalesce("earlier", F.lit(0))).alias("year_rebuilt")
    )
    return summary.join(rebuilt, "summary_year").drop("summary_year")
