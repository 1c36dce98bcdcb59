"""A timetable proposed from observed runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def timetable_proposal(facts: DataFrame, tolerance_minutes: int = 3) -> DataFrame:
    """For every stop of a trip, the arrival time its runs suggest, and punctuality now and then.

    The typical arrival at a stop is the lower median of its known arrivals. The
    proposal is the latest typical arrival up to this stop, so times never run
    backwards. Calls up to `tolerance_minutes` late, and early ones, are on time.

    A trip calls at a stop once a date, so a stop's arrivals fit in one row.
    Facts are dealt by trip once, for both the grouping and the running maximum.
    """
    calls = (
        facts.select("id_trip", "stop_sequence", "delay_minutes", "actual_seconds").repartition("id_trip")
        .groupBy("id_trip", "stop_sequence")
        .agg(
            F.sort_array(F.collect_list("actual_seconds")).alias("arrivals"),
            F.count("delay_minutes").alias("known_calls"),
            F.count_if(F.col("delay_minutes") <= tolerance_minutes).alias("on_time"),
        )
    )
    typical = F.get("arrivals", F.floor((F.size("arrivals") - 1) / 2).cast("int"))
    so_far = Window.partitionBy("id_trip").orderBy("stop_sequence")
    proposed = calls.withColumn("typical", typical).withColumn("proposed", F.max("typical").over(so_far))
    then = F.size(F.filter("arrivals", lambda a: a <= F.col("proposed") + 60 * tolerance_minutes))
    clock = F.format_string(
        "%02d:%02d:%02d", F.floor(F.col("proposed") / 3600), F.floor(F.col("proposed") % 3600 / 60), F.col("proposed") % 60
    )
    return proposed.select(
        "id_trip", "stop_sequence", F.when(F.col("proposed").isNotNull(), clock).alias("proposed_arrival"), "known_calls",
        F.try_divide(F.col("on_time").cast("double"), "known_calls").alias("on_time_now"),
        F.try_divide(then.cast("double"), "known_calls").alias("on_time_proposed"),
    )
