"""Fact loads, summaries and driver-history operations of the tram warehouse."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.calendars import key_month, key_year
from starmart.operators.merge import lookup_version
from starmart.plans.dimensions import DRIVER_DIM, apply_driver_snapshot
from starmart.plans.facts import FACT_COLUMNS, with_surrogate_keys
from starmart.sources.warehouse import shared_dir

SUMMARY_KEY = ["id_date", "id_route"]


def keyed_facts(facts: DataFrame, after: int = 0) -> DataFrame:
    """Facts in warehouse column order with surrogate keys ``after + 1 ..``.

    Numbering reads the facts twice, so they should come from stored rows.
    """
    return with_surrogate_keys(facts, after).select(*FACT_COLUMNS)


def summary_sums(facts: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Additive measures per (id_date, id_route) and ``also`` as exact sums, which can be added and subtracted."""
    malfunction = F.col("id_malfunction") != -1
    return facts.groupBy(*also, *SUMMARY_KEY).agg(
        *[
            F.sum(F.coalesce(c, F.lit(0))).alias(c)
            for c in ("delay_minutes", "planned_travel_time_minutes", "delay_caused_minutes")
        ],
        F.sum(F.coalesce(F.col("repair_duration_minutes").cast("bigint"), F.lit(0))).alias("repair_duration_minutes"),
        F.count(F.lit(1)).alias("operation_count"),
        F.count("delay_minutes").alias("known_delay_count"),
        F.count_if(F.col("delay_minutes") <= 3).alias("on_time_count"),
        F.count_if(malfunction).alias("malfunction_count"),
        F.count_if(malfunction & F.coalesce("is_on_site_repair", F.lit(False))).alias("on_site_count"),
    )


def sums_of(summary: DataFrame) -> DataFrame:
    """The exact sums that a stored delay summary stands for: its minutes have two decimals."""
    minutes = ("delay_minutes", "planned_travel_time_minutes", "delay_caused_minutes")
    return summary.withColumns({c: F.col(c).cast("decimal(38,2)") for c in minutes})


def added_sums(sums: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Sums of several origins added up per key and ``also``; types stay as they are."""
    measures = [f for f in sums.schema if f.name not in (*also, *SUMMARY_KEY)]
    return sums.groupBy(*also, *SUMMARY_KEY).agg(*[F.sum(f.name).cast(f.dataType).alias(f.name) for f in measures])


def sums_changed(new: DataFrame, old: DataFrame) -> DataFrame:
    """What to add to the stored sums when the facts ``new`` take the place of ``old``."""
    gone = summary_sums(old)
    measures = [c for c in gone.columns if c not in SUMMARY_KEY]
    change = added_sums(summary_sums(new).unionByName(gone.select(*SUMMARY_KEY, *[(-F.col(c)).alias(c) for c in measures])))
    return change.where(" OR ".join(f"{c} <> 0" for c in measures))


def as_summary(sums: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """The delay summary that exact sums stand for; a key whose facts are all gone has no row."""
    types = dict.fromkeys(("delay_minutes", "planned_travel_time_minutes", "delay_caused_minutes"), "double") | {"id_date": "int"}
    values = [F.col(c).cast(types.get(c, "bigint")).alias(c) for c in sums.columns if c not in also]
    return sums.where("operation_count > 0").select(*also, *values)


def delay_summary(facts: DataFrame) -> DataFrame:
    """Additive measures per (id_date, id_route); sums are exact, then converted."""
    return as_summary(summary_sums(facts))


def rollup_from_summary(summary: DataFrame) -> DataFrame:
    """Monthly route measures from the daily summary, ratios recomputed from sums."""
    g = summary.groupBy(
        key_year("id_date").alias("year"), key_month("id_date").alias("month"), "id_route"
    ).agg(
        F.sum("delay_minutes").alias("delay_minutes"),
        F.sum("operation_count").alias("operation_count"),
        F.sum("on_time_count").alias("_on_time"),
        F.sum("known_delay_count").alias("_known"),
    )
    return g.select(
        "year",
        "month",
        F.col("id_route").cast("bigint"),
        F.col("delay_minutes").cast("double"),
        F.col("operation_count").cast("bigint"),
        F.try_divide(F.col("delay_minutes"), F.col("operation_count")).alias("avg_delay"),
        F.try_divide(F.col("_on_time") * F.lit(100.0), F.col("_known")).alias("punctuality_pct"),
    )


def resolve_driver_version(stop_times: DataFrame, trips: DataFrame, drivers: DataFrame) -> DataFrame:
    """The driver version valid for each trip run (trip, service date) whose trip exists.

    Where the trip's driver is unknown, the key is NULL as well.
    """
    runs = stop_times.select("trip_id", "service_date").distinct()
    runs = runs.join(trips.select("trip_id", "driver_pesel"), "trip_id", "inner")
    versions = drivers.select("driver_pesel", "experience_category", "row_effective_date", "row_expiration_date")
    found = lookup_version(runs, versions, "driver_pesel", "service_date")
    known_driver = F.when(F.col("row_effective_date").isNotNull(), F.col("driver_pesel")).alias("driver_pesel")
    return found.select("trip_id", "service_date", known_driver, "experience_category", "row_effective_date")


def replay_driver_snapshots(driver_file: DataFrame) -> DataFrame:
    """Rebuild the type 2 driver history by applying each snapshot in date order.

    The distinct snapshot dates are a handful of values and are read to the
    driver to order the steps. Each step is checkpointed into the shared
    checkpoint folder, which cuts the lineage that would otherwise grow with
    every snapshot applied.
    """
    spark = driver_file.sparkSession
    shared_dir(spark)
    dates = sorted(r[0] for r in driver_file.select("snapshot_date").distinct().collect())
    dim = spark.createDataFrame([], DRIVER_DIM)
    for day in dates:
        dim = apply_driver_snapshot(dim, driver_file, day).rows.checkpoint()
    return dim.select("driver_pesel", "experience_category", "row_effective_date", "row_expiration_date", "is_current")
