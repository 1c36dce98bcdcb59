"""How malfunction delay travels through a tram's day.

A malfunction's delay stays with the tram from call to call until the tram has
made up for it: at each call the amount grows by the call's own malfunction and
is then cut to how late the tram really is. Written out, the amount after call i
is the smallest of L(j) + C(j+1) + ... + C(i) over the calls j up to i, where L
is the lateness and C the delay caused, and of C(1) + ... + C(i). That is a
running sum and a running minimum, so no step waits for the result of another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def knock_on_delay(facts: DataFrame) -> DataFrame:
    """Each fact's lateness, split into what arrived with the tram, what its malfunction added, and the rest.

    A chain is one tram's day, or one trip's where the tram is unknown. With an
    unknown delay all parts are NULL and the amount travels on uncut.
    """
    chain = Window.partitionBy("id_tram", "id_date", "alone").orderBy("scheduled_seconds", "id_trip", "stop_sequence")
    so_far = chain.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    zero = F.lit(0).cast("decimal(18,2)")
    wide = facts.select(
        "id_tram", "id_date", "id_trip", "stop_sequence", "delay_minutes", "scheduled_seconds",
        # A column of its own, so that all windows find the chains where the first one dealt them.
        F.when(F.col("id_tram") == -1, F.col("id_trip")).alias("alone"),
        F.greatest(F.coalesce("delay_caused_minutes", zero), zero).cast("decimal(18,2)").alias("caused"),
        F.greatest(F.col("delay_minutes").cast("decimal(18,2)"), F.when(F.col("delay_minutes").isNotNull(), zero)).alias("late"),
    )
    summed = wide.withColumn("sum", F.sum("caused").over(so_far).cast("decimal(18,2)"))
    passed = F.col("sum") + F.least(zero, F.min(F.col("late") - F.col("sum")).over(so_far))
    arrived = F.coalesce(F.lag("passed").over(chain), zero)
    known = F.col("delay_minutes").isNotNull()
    parts = summed.withColumn("passed", passed).withColumn("arrived", arrived).withColumn(
        "knock_on", F.when(known, F.least("late", "arrived"))
    )
    money = "decimal(10,2)"
    return parts.select(
        "id_tram", "id_date", "id_trip", "stop_sequence", "delay_minutes",
        F.col("knock_on").cast(money).alias("knock_on_minutes"),
        F.when(known, F.col("passed") - F.col("knock_on")).cast(money).alias("malfunction_minutes"),
        F.when(known, F.col("late") - F.col("passed")).cast(money).alias("other_minutes"),
    )
