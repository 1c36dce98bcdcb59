"""Disruptions: spells in which a line keeps running late.

Late calls are first gathered in slots as long as the largest pause a disruption
may have, so calls of one slot always belong together. Spells are then found over
a line's slots, whose number is set by the calendar and not by its traffic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.gtfs import event_time


def late_calls(facts: DataFrame, minutes: int = 10) -> DataFrame:
    """Facts delayed by more than `minutes`, with the second `at` which the tram came."""
    return facts.where(F.col("delay_minutes") > minutes).select(
        "id_route", "id_trip", "id_date", "id_stop", "id_malfunction", "delay_minutes",
        F.unix_seconds(event_time("service_date", F.col("actual_seconds"))).alias("at"),
    )


def line_disruptions(late: DataFrame, pause_seconds: int = 1800) -> DataFrame:
    """One row for each spell of a line's late calls without a pause of more than `pause_seconds`.

    `late` is read twice, so pass a stored table.
    """
    slotted = late.withColumn("slot", F.floor(F.col("at") / pause_seconds))
    slots = slotted.groupBy("id_route", "slot").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    line = Window.partitionBy("id_route").orderBy("slot")
    before = F.lag("last").over(line)
    opens = F.when(before.isNull() | (F.col("first") - before > pause_seconds), F.col("first"))
    spells = slots.withColumn("opens", opens).select("id_route", "slot", F.last("opens", ignorenulls=True).over(line).alias("started"))
    return (
        slotted.join(spells, ["id_route", "slot"]).groupBy("id_route", "started")
        .agg(
            F.timestamp_seconds(F.max("at")).alias("ended_at"),
            F.count("*").alias("late_calls"),
            F.count_distinct("id_trip", "id_date").alias("trip_runs"),
            F.count_distinct("id_stop").alias("stops"),
            F.max("delay_minutes").alias("max_delay_minutes"),
            F.count_if(F.col("id_malfunction") != -1).alias("malfunctions"),
        )
        .select(
            "id_route", F.timestamp_seconds("started").alias("started_at"), "ended_at", "late_calls", "trip_runs", "stops",
            "max_delay_minutes", "malfunctions",
        )
    )
