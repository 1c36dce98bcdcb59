"""Source audits and warehouse integrity checks for the tram-operations load.

These jobs size and police the load: how dirty and how late the stop-time
feed is, which keys repeat or dangle, which values break column rules, which
incidents cannot be attached to a call, and whether the driver history is a
proper type 2 history.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.gtfs import schedule_hour
from starmart.operators.checks import ColumnRule, KeyUse, column_violations, dangling_references, duplicate_keys
from starmart.plans.dimensions import accept_tram_lines, load_drivers_history, load_malfunctions, load_trams
from starmart.plans.facts import CALL, FACT_COLUMNS, FACT_KEY
from starmart.sources.transit import SNAPSHOT_T1, SNAPSHOT_T2, TransitSources


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def stop_time_profile(stop_times: DataFrame) -> DataFrame:
    """Volumes, distinct rows, calls, missing actual times, after-midnight calls and trips per service year.

    The feed is read once and reduced step by step: to distinct rows, calls,
    trips of a year and years, each counting the level below it.
    """
    copies, one = F.col("rows"), F.count(F.lit(1))
    sums = ["rows", "missing_actual", "after_midnight"]
    rows = (
        stop_times.groupBy(*stop_times.columns).agg(one.alias("rows"))
        .withColumn("missing_actual", F.when(F.col("actual_arrival_time").isNull(), copies).otherwise(0))
        .withColumn("after_midnight", F.when(schedule_hour("arrival_time") >= 24, copies).otherwise(0))
    )
    calls = rows.groupBy(*CALL).agg(one.alias("distinct_rows"), *[F.sum(c).alias(c) for c in sums])
    sums.append("distinct_rows")
    trips = calls.groupBy(F.year("service_date").alias("year"), "trip_id").agg(
        one.alias("calls"), *[F.sum(c).alias(c) for c in sums]
    )
    sums.append("calls")
    return (
        trips.groupBy("year").agg(one.alias("distinct_trips"), *[F.sum(c).alias(c) for c in sums])
        .select("year", "rows", "distinct_rows", "calls", "missing_actual", "after_midnight", "distinct_trips")
    )


def late_records_audit(stop_times: DataFrame, late_after_days: int = 1) -> DataFrame:
    """How many distinct records arrive more than ``late_after_days`` days after service, per month."""
    rows = stop_times.distinct().select(
        F.year("service_date").alias("year"),
        F.month("service_date").alias("month"),
        F.datediff(F.to_date("recorded_at"), F.col("service_date")).alias("lateness_days"),
    )
    g = rows.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("lateness_days") > late_after_days).alias("late_records"),
        F.max("lateness_days").alias("max_lateness_days"),
    )
    return g.select(
        F.col("year").cast("int"),
        F.col("month").cast("int"),
        F.col("records").cast("bigint"),
        F.col("late_records").cast("bigint"),
        F.try_divide(F.col("late_records").cast("double"), F.col("records")).alias("late_share"),
        F.col("max_lateness_days").cast("int"),
    )


def incident_call_conflicts(incidents: DataFrame, stop_times: DataFrame, malfunctions: DataFrame) -> DataFrame:
    """Incidents without a call, with an unknown code, or sharing a call with another incident.

    Only the calls that incidents name are told apart. The feed passes by a hash
    table of the incidents' calls, so no task sorts or holds its calls.
    """
    inc = incidents.select("incident_id", *CALL, "malfunction_id").distinct()
    calls = stop_times.select(*CALL).join(inc.select(*CALL).hint("shuffle_hash"), CALL, "left_semi").distinct()
    no_call = inc.join(calls, CALL, "left_anti").withColumn("problem", F.lit("no_call"))
    known = malfunctions.select(F.col("id_malfunction").alias("malfunction_id"))
    unknown = inc.join(known, "malfunction_id", "left_anti").withColumn("problem", F.lit("unknown_code"))
    shared_calls = (
        inc.select("incident_id", *CALL).distinct().groupBy(*CALL).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    )
    shared = inc.join(shared_calls.select(*CALL), CALL, "left_semi").withColumn("problem", F.lit("shared_call"))
    cols = ["incident_id", *CALL, "problem"]
    return _union([no_call.select(*cols), unknown.select(*cols), shared.select(*cols)]).distinct()


def duplicate_source_keys(src: TransitSources) -> DataFrame:
    """Business keys occurring on two or more rows of each source table."""
    t = F.trim
    checks = [
        (src.tram_file, [F.col("snapshot_date"), t("tram_id")], "tram_csv"),
        (src.malfunction_file, [F.col("snapshot_date"), t("malfunction_id")], "malfunction_csv"),
        (src.driver_file, [F.col("snapshot_date"), t("driver_pesel")], "driver_csv"),
        (src.stop_times, [F.col(c) for c in CALL], "gtfs_stop_times"),
        (src.incidents, [F.col("incident_id")], "incident_log"),
        (src.weather, [F.col("full_date"), F.col("district")], "daily_weather"),
        (src.holidays, [F.col("full_date")], "public_holidays"),
    ]
    return _union([duplicate_keys(df, keys, name) for df, keys, name in checks])


def orphan_source_keys(src: TransitSources) -> DataFrame:
    """References from source rows to keys missing from the referenced source or dimension."""
    trams = load_trams(src.tram_file).rows
    malfunctions = load_malfunctions(src.malfunction_file).rows
    drivers = load_drivers_history(src.driver_file).rows
    return dangling_references([
        KeyUse(
            src.trips,
            {"gtfs_trips.route_id": ["route_id"], "gtfs_trips.tram_id": ["tram_id"], "gtfs_trips.driver_pesel": ["driver_pesel"]},
            {"gtfs_stop_times.trip_id": ["trip_id"]},
        ),
        KeyUse(
            src.stop_times, {"gtfs_stop_times.trip_id": ["trip_id"], "gtfs_stop_times.stop_id": ["stop_id"]}, {"incident_log.call": CALL}
        ),
        KeyUse(src.incidents, {"incident_log.call": CALL, "incident_log.malfunction_id": ["malfunction_id"]}, {}),
        KeyUse(src.routes, {}, {"gtfs_trips.route_id": ["route_id"]}),
        KeyUse(src.stops, {}, {"gtfs_stop_times.stop_id": ["stop_id"]}),
        KeyUse(malfunctions, {}, {"incident_log.malfunction_id": ["id_malfunction"]}),
        KeyUse(trams, {}, {"gtfs_trips.tram_id": ["id_tram"]}),
        KeyUse(drivers, {}, {"gtfs_trips.driver_pesel": ["driver_pesel"]}),
    ])


# Warehouse column rules over the source values that feed each column.
SOURCE_COLUMN_RULES: dict[str, list[ColumnRule]] = {
    "gtfs_routes": [
        ColumnRule("route_short_name", 20),
        ColumnRule("route_long_name", 255),
        ColumnRule("route_color", 7, nullable=True),
    ],
    "gtfs_stops": [
        ColumnRule("stop_name", 100),
        ColumnRule("stop_code", 50, nullable=True),
        ColumnRule("district", 100, nullable=True),
    ],
    "gtfs_trips": [
        ColumnRule("trip_headsign", 255),
        ColumnRule("trip_short_name", 50, nullable=True),
    ],
    "tram_csv": [
        ColumnRule("tram_id"),
        ColumnRule("production_date"),
        ColumnRule("model", 100),
    ],
    "malfunction_csv": [
        ColumnRule("malfunction_id"),
        ColumnRule("type", 100),
        ColumnRule("description", 255, nullable=True),
    ],
    "driver_csv": [
        ColumnRule("driver_pesel", 11),
        ColumnRule("driver_name", 50),
        ColumnRule("driver_surname", 50),
        ColumnRule("experience_category", 50, nullable=True),
    ],
}


def source_column_violations(src: TransitSources) -> DataFrame:
    """NOT NULL and maximum-length violations per source table, column and rule."""
    frames = {
        "gtfs_routes": src.routes,
        "gtfs_stops": src.stops,
        "gtfs_trips": src.trips,
        "tram_csv": src.tram_file,
        "malfunction_csv": src.malfunction_file,
        "driver_csv": src.driver_file,
    }
    return _union([column_violations(frames[t], t, rules) for t, rules in SOURCE_COLUMN_RULES.items()])


def driver_history_integrity(drivers: DataFrame) -> DataFrame:
    """Problems of a type 2 history per business key.

    ``no_current``/``many_current``: not exactly one current row; ``overlap``:
    two versions intersect; ``gap``: a version's expiration differs from the
    next version's start; ``flag``: ``is_current`` disagrees with an open
    expiration. Versions are compared with their successor in start order,
    which finds every overlap, within each key's few versions.
    """
    w = Window.partitionBy("driver_pesel").orderBy("row_effective_date", "id_driver")
    v = drivers.select(
        "driver_pesel",
        "row_effective_date",
        "row_expiration_date",
        "is_current",
        F.lead("row_effective_date").over(w).alias("_next_start"),
    )
    overlap = F.col("_next_start").isNotNull() & (
        F.col("row_expiration_date").isNull() | (F.col("_next_start") < F.col("row_expiration_date"))
    )
    gap = F.col("_next_start").isNotNull() & ~F.col("row_expiration_date").eqNullSafe(F.col("_next_start"))
    flag = F.col("is_current") != F.col("row_expiration_date").isNull()
    per_key = v.groupBy("driver_pesel").agg(
        F.count_if(F.col("is_current")).alias("_current"),
        F.count_if(overlap).alias("_overlap"),
        F.count_if(gap).alias("_gap"),
        F.count_if(flag).alias("_flag"),
    )
    problems = F.array_compact(
        F.array(
            F.when(F.col("_current") == 0, F.lit("no_current")),
            F.when(F.col("_current") >= 2, F.lit("many_current")),
            F.when(F.col("_overlap") > 0, F.lit("overlap")),
            F.when(F.col("_gap") > 0, F.lit("gap")),
            F.when(F.col("_flag") > 0, F.lit("flag")),
        )
    )
    return per_key.select("driver_pesel", F.explode(problems).alias("problem"))


# The values of a fact that tell something about its call.
COMPARED = [c for c in FACT_COLUMNS if c not in (*FACT_KEY, "trip_operations_id", "id_driver")]


def side_by_side(stored: DataFrame, rebuilt: DataFrame, columns: Sequence[str], sides: tuple[str, str]) -> DataFrame:
    """One row per call with the values of its stored and its rebuilt fact, named by ``sides``; NULL where a side lacks it.

    Rebuilt facts come dealt by trip. Only the stored ones are dealt to them, so
    the two are grouped where they meet; a join on the call would move both.
    """
    dealt = stored.repartition("id_trip").select(*FACT_KEY, F.struct(*columns).alias(sides[0]))
    both = dealt.unionByName(rebuilt.select(*FACT_KEY, F.struct(*columns).alias(sides[1])), allowMissingColumns=True)
    return both.groupBy(*FACT_KEY).agg(*[F.max(side).alias(side) for side in sides])


def fact_drift(stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Calls whose stored fact differs from the one a full rebuild gives.

    ``stored_only``: a later correction made the call invalid; ``rebuilt_only``:
    the call is missing from the warehouse; ``changed``: some value differs.
    Surrogate keys say nothing about a call and are not compared.
    """
    status = (
        F.when(F.col("rebuilt").isNull(), "stored_only").when(F.col("stored").isNull(), "rebuilt_only").otherwise("changed")
    )
    sides = ("stored", "rebuilt")
    shown = [F.col(f"{side}.{c}").alias(f"{side}_{c}") for c in ("delay_minutes", "id_malfunction", "id_tram") for side in sides]
    return (
        side_by_side(stored, rebuilt, COMPARED, sides)
        .where(~F.col("stored").eqNullSafe(F.col("rebuilt")))
        .select(*FACT_KEY, status.alias("status"), *shown)
    )


def match_tram_snapshots(tram_file: DataFrame, earlier=SNAPSHOT_T1, later=SNAPSHOT_T2) -> DataFrame:
    """Tram ids matched between two snapshots, new in the later one, or kept from the earlier one."""
    accepted, _ = accept_tram_lines(tram_file)
    values = ["model", "production_year", "last_service_date"]
    t = accepted.where(F.col("snapshot_date") == F.lit(earlier)).select(
        "id_tram", *[F.col(c).alias(f"t_{c}") for c in values], F.lit(True).alias("_t")
    )
    s = accepted.where(F.col("snapshot_date") == F.lit(later)).select(
        "id_tram", *[F.col(c).alias(f"s_{c}") for c in values], F.lit(True).alias("_s")
    )
    j = t.join(s, "id_tram", "full_outer")
    status = (
        F.when(F.col("_t").isNotNull() & F.col("_s").isNotNull(), "matched")
        .when(F.col("_s").isNotNull(), "source_only")
        .otherwise("target_only")
    )
    differs: Column = F.lit(False)
    for c in values:
        differs = differs | ~F.col(f"t_{c}").eqNullSafe(F.col(f"s_{c}"))
    return j.select(
        F.col("id_tram").cast("int"),
        status.alias("status"),
        F.when(status == "matched", differs).alias("changed"),
    )
