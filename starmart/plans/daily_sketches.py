"""Distinct trips and delay quantiles of any period from one small row a day.

Neither can be added up from daily numbers, so each day keeps two mergeable
sketches: a HyperLogLog sketch of its trips and a KLL sketch of its delays. A
month, a year or all facts are answered by merging the days' sketches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.calendars import key_month, key_year
from starmart.operators.olap import labelled_rollup

#: 2**14 registers: a standard error of 0.8 % of the distinct trips.
TRIP_BITS = 14
#: Quantiles are off by less than 0.5 % of the ranks.
DELAY_K = 800
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def daily_sketches(facts: DataFrame) -> DataFrame:
    """One row for each date with facts."""
    return facts.groupBy("id_date").agg(
        F.count("delay_minutes").alias("known_delay_count"),
        F.hll_sketch_agg("id_trip", F.lit(TRIP_BITS)).alias("trips"),
        F.kll_sketch_agg_double(F.col("delay_minutes").cast("double"), F.lit(DELAY_K)).alias("delays"),
    )


def distribution_rollup(daily: DataFrame) -> DataFrame:
    """Distinct trips and delay quantiles for all dates and each year, month and day; NULL without known delays."""
    days = daily.select(
        key_year("id_date").alias("year"), key_month("id_date").alias("month"),
        F.pmod(F.col("id_date"), F.lit(100)).cast("int").alias("day_of_month"),
        "known_delay_count", "trips", F.when(F.col("known_delay_count") > 0, F.col("delays")).alias("delays"),
    )
    merged = labelled_rollup(
        days,
        ["year", "month", "day_of_month"],
        [
            F.sum("known_delay_count").alias("known_delay_count"),
            F.hll_sketch_estimate(F.hll_union_agg("trips")).alias("distinct_trips"),
            F.kll_merge_agg_double("delays", F.lit(DELAY_K)).alias("delays"),
        ],
        ["all", "year", "month", "day"],
    )
    known = F.col("known_delay_count") > 0
    return merged.select(
        "level", "year", "month", "day_of_month", "known_delay_count", "distinct_trips",
        *[F.when(known, F.kll_sketch_get_quantile_double("delays", F.lit(q))).alias(name) for name, q in QUANTILES.items()],
    )
