"""Streaming ingest of realized stop-time records.

Records arrive in any order, late, repeated and corrected. Each micro-batch
(``foreachBatch``) does the work of an upsert by call:

1. writes the values of its records to the ``call_log``;
2. finds its invalid records, with the first failed rule, for ``quarantine``;
3. finds the trip runs (trip, service date) it touched, merges every logged
   value of those runs (latest ``recorded_at`` wins, so an earlier or
   repeated record changes nothing) and rebuilds their facts, which need the
   whole run for the planned travel time, as the runs' new version in ``run_facts``;
4. when asked, works out by how much the touched runs change the daily sums:
   their new facts less their old ones, for ``date_summary``.

All of it becomes visible in one commit that carries the batch id. A batch
replayed after a restart is skipped, and the stream's checkpoint records which
input was consumed, so a stop at any point loses and duplicates nothing.

A run's current facts are those of the latest batch that touched it; the current
summary is the sum of all changes. A batch reads only the log and the facts of the
months it touches. Each batch adds one folder per table; as soon as ``compact_every``
of one size exist they are merged into one. No watermark is set, so late records
are never dropped.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmart.functions.gtfs import event_time
from starmart.plans.change_loads import rows_of_runs
from starmart.plans.dimensions import load_drivers_history, load_malfunctions, load_trams
from starmart.plans.facts import call_values, facts_from_calls, merge_call_values, quarantine_records
from starmart.plans.loads import added_sums, as_summary, sums_changed
from starmart.sources.transit import SCHEMAS, SERVICE_END, SERVICE_START, TransitSources
from starmart.sources.warehouse import Warehouse, kept

RUN = ["trip_id", "service_date"]
FACT_RUN = ["id_trip", "id_date"]


@dataclass(frozen=True)
class Lookups:
    """Static tables the stream joins: schedule sources and loaded dimensions."""

    trips: DataFrame
    routes: DataFrame
    stops: DataFrame
    incidents: DataFrame
    trams: DataFrame
    malfunctions: DataFrame
    drivers: DataFrame
    start: _dt.date = SERVICE_START
    end: _dt.date = SERVICE_END

    @classmethod
    def from_sources(cls, src: TransitSources) -> "Lookups":
        return cls(
            trips=src.trips,
            routes=src.routes,
            stops=src.stops,
            incidents=src.incidents,
            trams=load_trams(src.tram_file).rows,
            malfunctions=load_malfunctions(src.malfunction_file).rows,
            drivers=load_drivers_history(src.driver_file).rows,
        )


class ArrivalStore:
    """The tables a stop-time stream keeps current, in a versioned warehouse."""

    def __init__(self, spark: SparkSession, root: str, lookups: Lookups, keep_summary: bool = False,
                 compact_every: int = 10):
        self.spark = spark
        self.compact_every = compact_every
        self.wh = Warehouse(spark, root)
        self.lookups = lookups
        self.keep_summary = keep_summary

    # -- one micro-batch ----------------------------------------------------

    def apply_batch(self, records: DataFrame, batch_id: int) -> None:
        if self.wh.committed_batch("run_facts", batch_id):
            return
        lk = self.lookups
        # Records are logged as they come: whoever reads the log takes the latest of each call, and deals them only then.
        calls = call_values(records).withColumn("service_month", _month_of(F.col("service_date")))
        log = self.wh.stage(calls, "call_log", ["service_month"], append=True)
        bad = quarantine_records(records, lk.trips, lk.routes, lk.stops, lk.start, lk.end)
        staged = [log, self.wh.stage(bad, "quarantine", append=True)]

        new_calls = self.wh.read_staged(log)
        touched = new_calls.where("service_month IS NOT NULL").select(*RUN, "service_month").distinct()
        # A few values for each year of service; with them Spark skips the folders of all other months.
        months = [r[0] for r in touched.select("service_month").distinct().collect()]
        logged = self.wh.read_table("call_log").unionByName(new_calls) if self.wh.exists("call_log") else new_calls
        logged = merge_call_values(logged.where(F.col("service_month").isin(months)).drop("service_month"))
        incidents = rows_of_runs(lk.incidents, touched)
        built = facts_from_calls(
            rows_of_runs(logged, touched),
            lk.trips, lk.routes, lk.stops, incidents, lk.trams, lk.malfunctions, lk.drivers, lk.start, lk.end,
        )
        # Marker rows record that a run was rebuilt even if none of its calls is valid now.
        markers = touched.select(
            F.col("trip_id").alias("id_trip"),
            F.date_format("service_date", "yyyyMMdd").cast("int").alias("id_date"),
        )
        facts = built.facts.withColumn("_marker", F.lit(False)).unionByName(
            markers.withColumn("_marker", F.lit(True)), allowMissingColumns=True
        )
        facts = facts.withColumn("_batch", F.lit(batch_id)).withColumn("fact_month", F.floor(F.col("id_date") / 100))
        staged.append(self.wh.stage(facts, "run_facts", ["fact_month"], append=True))
        if self.keep_summary:
            new = self.wh.read_staged(staged[-1]).where("NOT _marker")
            old = new.limit(0)
            if self.wh.exists("run_facts"):
                near = self.wh.read_table("run_facts").where(F.col("fact_month").isin(months))
                old = _latest(near.join(markers, FACT_RUN, "left_semi")).where("NOT _marker")
            staged.append(self.wh.stage(sums_changed(new, old), "date_summary", append=True))
        self.wh.commit(*staged, batch_id=batch_id)
        self.compact()

    def compact(self) -> None:
        """Merge the newest folders of every table where enough of one size exist, all in one commit.

        It runs between batches: a stop before the commit leaves the old
        folders in force, and the next batch makes up for it.
        """
        due = self.wh.due_to_merge("run_facts", self.compact_every)
        if due[0] < 2:
            return

        def newest(table: str) -> DataFrame:
            return self.wh.read_table(table, newest=due[0])

        calls = merge_call_values(newest("call_log")).withColumn("service_month", _month_of(F.col("service_date")))
        staged = [
            self.wh.stage(calls, "call_log", ["service_month"], merged=due),
            self.wh.stage(newest("quarantine"), "quarantine", merged=due),
            self.wh.stage(_latest(newest("run_facts")), "run_facts", ["fact_month"], merged=due),
        ]
        if self.keep_summary:
            staged.append(self.wh.stage(added_sums(newest("date_summary")), "date_summary", merged=due))
        self.wh.commit(*staged)

    # -- current state --------------------------------------------------------

    def current_facts(self) -> DataFrame:
        """Facts as of the last committed batch: each run's latest rebuild."""
        return _latest(self.wh.read_table("run_facts")).where("NOT _marker").drop("_marker", "_batch", "fact_month")

    def current_summary(self) -> DataFrame:
        """Daily route summary as of the last committed batch."""
        return as_summary(added_sums(self.wh.read_table("date_summary")))

    # -- the stream -----------------------------------------------------------

    def start(self, stop_times_path: str, checkpoint: str, max_files_per_trigger: int | None = None,
              available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
        reader = self.spark.readStream.schema(SCHEMAS["gtfs_stop_times"])
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        stream = reader.parquet(stop_times_path)
        writer = stream.writeStream.foreachBatch(self.apply_batch).option("checkpointLocation", checkpoint)
        if available_now:
            writer = writer.trigger(availableNow=True)
        elif processing_time:
            writer = writer.trigger(processingTime=processing_time)
        return writer.start()


def _latest(versions: DataFrame) -> DataFrame:
    """The rows that the last batch wrote for each trip run, its marker included.

    The markers tell which versions a later batch replaced. These are stored
    first, so Spark knows their size and leaves the facts in place where they are few.
    """
    batches = versions.where("_marker").groupBy(*FACT_RUN).agg(F.array_sort(F.collect_set("_batch")).alias("all"))
    replaced = batches.where("size(all) > 1").select(*FACT_RUN, F.explode(F.expr("slice(all, 1, size(all) - 1)")).alias("_batch"))
    return versions.join(kept(replaced, "replaced-runs"), [*FACT_RUN, "_batch"], "left_anti")


def _month_of(day) -> F.Column:
    return (F.year(day) * 100 + F.month(day)).cast("int")


def run_to_end(query: StreamingQuery) -> None:
    """Block until an ``availableNow`` stream has consumed all input."""
    query.awaitTermination()


def delay_windows(facts: DataFrame, minutes: int = 15) -> DataFrame:
    """Mean delay per line in tumbling windows of actual arrival time.

    Event time is service-date midnight plus the actual arrival seconds
    (hours may pass 24); calls without an actual time are left out.
    """
    known = facts.where(F.col("actual_seconds").isNotNull()).withColumn(
        "_event", event_time(F.col("service_date"), F.col("actual_seconds"))
    )
    g = known.groupBy(F.window("_event", f"{minutes} minutes").alias("_w"), "id_route").agg(
        F.count(F.lit(1)).alias("calls"),
        F.sum("delay_minutes").alias("_delay"),
        F.count("delay_minutes").alias("_known"),
    )
    return g.select(
        F.col("_w.start").alias("window_start"),
        F.col("id_route").cast("bigint"),
        F.col("calls").cast("bigint"),
        F.try_divide(F.col("_delay").cast("double"), F.col("_known").cast("double")).alias("mean_delay"),
    )
