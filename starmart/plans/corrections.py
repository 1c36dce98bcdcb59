"""Correction of stored facts by what the sources say now.

Incremental loads only append, so a fact keeps the values that were known when it
was loaded. From time to time the stored facts are therefore compared with those
that all records give today, and brought in line with them.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.calendars import key_month, key_year
from starmart.operators.keys import max_key
from starmart.plans.audits import COMPARED, side_by_side
from starmart.plans.dimensions import load_routes, load_stops, load_trips
from starmart.plans.facts import FACT_COLUMNS, FACT_KEY, build_facts, fact_table
from starmart.plans.loads import keyed_facts
from starmart.plans.warehouse_load import FACT_ON_DISK, PARTITIONS, TABLE_ORDER, check_star, stage_summaries
from starmart.sources.transit import SERVICE_END, SERVICE_START, SNAPSHOT_T2, TransitSources
from starmart.sources.warehouse import Warehouse, frees_intermediates, kept

FACTS = "trip_operations_fact"
REPORT = "fact_corrections"


def compared_facts(stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """One row per call with its fact on either side and whether it is added, removed, changed or unchanged.

    Surrogate keys and driver keys say nothing about a call and are not compared.
    """
    now = fact_table(rebuilt.withColumn("trip_operations_id", F.lit(None)))
    same = " AND ".join(f"old.{c} <=> new.{c}" for c in COMPARED)
    status = f"CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' WHEN {same} THEN 'unchanged' ELSE 'changed' END"
    return side_by_side(stored, now, FACT_COLUMNS, ("old", "new")).withColumn("status", F.expr(status))


def corrected_facts(compared: DataFrame, after: int) -> DataFrame:
    """The facts that hold now; corrected ones keep their surrogate key, new ones are numbered after ``after``."""
    values = [f"IF(status = 'unchanged', old.{c}, new.{c}) AS {c}" for c in FACT_COLUMNS if c != "trip_operations_id"]
    known = compared.where("status IN ('unchanged', 'changed')").selectExpr("old.trip_operations_id", *values)
    added = compared.where("status = 'added'").select("new.*").drop("trip_operations_id")
    return fact_table(known.unionByName(keyed_facts(added, after)))


def correction_report(compared: DataFrame) -> DataFrame:
    """Per month of service, how many facts a correction touches and the total delay before and after it."""
    kinds = ("changed", "removed", "added", "unchanged")
    return compared.groupBy(key_year("id_date").cast("int").alias("year"), key_month("id_date").cast("int").alias("month")).agg(
        *[F.count_if(F.col("status") == kind).alias(f"facts_{kind}") for kind in kinds],
        *[
            F.sum(F.coalesce(f"{side}.delay_minutes", F.lit(0))).cast("double").alias(name)
            for side, name in (("old", "delay_before"), ("new", "delay_after"))
        ],
    )


@frees_intermediates
def correct_facts(
    spark: SparkSession, src: TransitSources, root: str, snapshot: _dt.date = SNAPSHOT_T2,
    start: _dt.date = SERVICE_START, end: _dt.date = SERVICE_END,
) -> DataFrame:
    """Bring the facts of the warehouse at ``root`` in line with all records, and report per month what changed.

    The dimensions stay as the last load left them. Facts, the summaries of the
    years with changes and the report become visible in one commit after the
    facts have passed the checks of a load, so a failure leaves the previous
    tables. Where nothing differs, no fact is written. Otherwise the table is
    written whole, which also merges the folders that earlier loads appended.
    """
    wh = Warehouse(spark, root)
    seen = src.as_of_snapshot(snapshot, None)
    dims = {name: wh.read_table(name) for name in TABLE_ORDER[:-1]}
    stored = wh.read_table(FACTS, FACT_ON_DISK)
    rebuilt = build_facts(
        seen.stop_times, load_trips(seen.trips).accepted, load_routes(seen.routes).accepted, load_stops(seen.stops).accepted,
        seen.incidents, dims["tram_dim"], dims["malfunction_dim"], dims["driver_dim"], start, end,
    )
    compared = kept(compared_facts(stored, rebuilt.facts), "compared-facts")
    staged = [wh.stage(correction_report(compared), REPORT)]
    differing = compared.where("status <> 'unchanged'").select(key_year("id_date").cast("int").alias("fact_year"))
    if not differing.isEmpty():
        facts = wh.stage(corrected_facts(compared, max_key(stored, "trip_operations_id")), FACTS, PARTITIONS[FACTS])
        written = wh.read_staged(facts)
        check_star(dims, written.drop("fact_year"))
        staged += [facts, *stage_summaries(wh, written, differing)]
    wh.commit(*staged)
    return wh.read_table(REPORT)
