"""Streaming jobs over the sources in ``folder``: run the stream to the end of its input.

Each job streams one source table with an ``availableNow`` trigger, keeps
its state and output in a fresh folder under the shared checkpoint folder,
waits until all input is consumed and returns the current result as a
DataFrame. In production the same classes run with a processing-time
trigger over a landing folder and keep going.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.sources.transit import read_transit_sources
from starmart.sources.warehouse import fresh_folder
from starmart.streaming.arrivals import ArrivalStore, Lookups, delay_windows, run_to_end
from starmart.streaming.incidents import IncidentCounts


def _table_glob(folder: str, name: str) -> str:
    # A glob lets the file stream source read a single Parquet file as well as a folder of parts.
    return f"{folder.rstrip('/')}/{name}.parquet*"


def _arrivals(spark: SparkSession, folder: str, keep_summary: bool = False) -> ArrivalStore:
    src = read_transit_sources(spark, folder)
    root = fresh_folder(spark, "arrivals")
    store = ArrivalStore(spark, root, Lookups.from_sources(src), keep_summary=keep_summary)
    query = store.start(_table_glob(folder, "gtfs_stop_times"), f"{root}/_checkpoint")
    run_to_end(query)
    return store


def stream_realized_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    facts = _arrivals(spark, folder).current_facts()
    return facts.select(
        F.col("id_trip").cast("bigint"),
        F.col("id_date").cast("int"),
        F.col("stop_sequence").cast("smallint"),
        F.col("id_stop").cast("bigint"),
        F.col("id_time").cast("int"),
        F.col("delay_minutes").cast("decimal(10,2)"),
        F.col("planned_travel_time_minutes").cast("decimal(10,2)"),
        F.col("id_malfunction").cast("int"),
    )


def live_delay_windows(spark: SparkSession, folder: str) -> DataFrame:
    return delay_windows(_arrivals(spark, folder).current_facts(), minutes=15)


def stream_summary_refresh(spark: SparkSession, folder: str) -> DataFrame:
    summary = _arrivals(spark, folder, keep_summary=True).current_summary()
    return summary.select(
        F.col("id_date").cast("int"),
        F.col("id_route").cast("bigint"),
        F.col("delay_minutes").cast("double"),
        F.col("operation_count").cast("bigint"),
        F.col("known_delay_count").cast("bigint"),
        F.col("on_time_count").cast("bigint"),
        F.col("malfunction_count").cast("bigint"),
    )


def stream_incident_counts(spark: SparkSession, folder: str) -> DataFrame:
    root = fresh_folder(spark, "incident-counts")
    counts = IncidentCounts(spark, root)
    run_to_end(counts.start(_table_glob(folder, "incident_log"), f"{root}/_checkpoint"))
    return counts.current()
