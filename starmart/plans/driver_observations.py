"""Driver history from observations that may arrive in any order.

A type 2 history alone can't take in an older snapshot: equal values seen later
are no longer in it, so it would not know where the older ones end. The
observations behind the history are therefore stored beside it, one for each
driver and date. A late snapshot adds its own, and the history is rebuilt from
all of them, which splits the version it falls into where its values differ.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.merge import type2_history
from starmart.plans.audits import driver_history_integrity
from starmart.plans.dimensions import DRIVER_OVERWRITTEN, DRIVER_TRACKED, clean_text

KEY = ["driver_pesel", "observed_on"]
VALUES = ["driver_name", "driver_surname", "experience_category"]


def history_problems(stored: DataFrame) -> DataFrame:
    """`driver_pesel`, `problem` of stored histories that can't be trusted.

    Besides the problems of `driver_history_integrity`, two versions may start
    on one date (`same_start`).
    """
    starts = stored.groupBy("driver_pesel", "row_effective_date").count().where("count > 1")
    return driver_history_integrity(stored.withColumnRenamed("version_id", "id_driver")).unionByName(
        starts.select("driver_pesel", F.lit("same_start").alias("problem")).distinct()
    )


def observed_versions(stored: DataFrame, problems: DataFrame) -> DataFrame:
    """One observation for each stored version of a sound history, on the day it starts."""
    sound = stored.join(problems.select("driver_pesel"), "driver_pesel", "left_anti")
    return sound.select(
        "driver_pesel", F.col("row_effective_date").alias("observed_on"),
        clean_text("driver_name").alias("driver_name"), clean_text("driver_surname").alias("driver_surname"),
        F.lower(F.nullif(clean_text("experience_category"), F.lit(""))).alias("experience_category"),
    )


def add_observations(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    """Observations with those that arrived now, which replace earlier ones of the same driver and date."""
    return stored.join(arrived.select(*KEY), KEY, "left_anti").unionByName(arrived)


def history_of(observations: DataFrame) -> DataFrame:
    """The type 2 history that the observations tell, whatever order they came in."""
    return type2_history(observations, "driver_pesel", DRIVER_TRACKED, DRIVER_OVERWRITTEN, "observed_on", "id_driver")
