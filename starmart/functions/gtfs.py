"""Schedule (GTFS-style) time text.

Times are written ``H:MM:SS`` or ``HH:MM:SS`` and count from midnight of the
service date; hours pass 23 for trips that run after midnight.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.functions.columns import col_of

# One or two hour digits, then minutes and seconds below 60.
SCHEDULE_TIME_TEXT = r"^[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]$"

SECONDS_PER_DAY = 86400


def is_schedule_time(c: Column | str) -> Column:
    return col_of(c).rlike(SCHEDULE_TIME_TEXT)


def schedule_seconds(c: Column | str) -> Column:
    """Seconds after service-date midnight, NULL for malformed text."""
    t = col_of(c)
    parts = F.split(t, ":")
    seconds = (
        parts.getItem(0).cast("int") * 3600
        + parts.getItem(1).cast("int") * 60
        + parts.getItem(2).cast("int")
    )
    return F.when(t.rlike(SCHEDULE_TIME_TEXT), seconds)


def time_key(seconds: Column) -> Column:
    """``hour * 100 + minute`` of a time of day, wrapping past midnight."""
    of_day = F.pmod(seconds, F.lit(SECONDS_PER_DAY))
    return (F.floor(of_day / 3600) * 100 + F.floor(F.pmod(of_day, F.lit(3600)) / 60)).cast(
        "int"
    )


def schedule_hour(c: Column | str) -> Column:
    """The hour field as written, which may be 24 or more."""
    return F.split(col_of(c), ":").getItem(0).try_cast("int")


def event_time(service_date: Column | str, seconds: Column) -> Column:
    """Timestamp of service-date midnight plus a number of seconds."""
    midnight = F.unix_seconds(F.to_timestamp(col_of(service_date)))
    return F.timestamp_seconds(midnight + seconds)


# -- the same rules as Spark SQL text, for statements built with run_sql --------


def seconds_sql(c: str) -> str:
    """SQL of ``schedule_seconds`` over the column or expression ``c``."""
    pattern = "'" + SCHEDULE_TIME_TEXT + "'"
    parts = [f"CAST(split({c}, ':')[{i}] AS INT)" for i in range(3)]
    return f"CASE WHEN {c} RLIKE {pattern} THEN {parts[0]} * 3600 + {parts[1]} * 60 + {parts[2]} END"


def bad_time_sql(arrival: str, actual: str) -> str:
    """SQL: the scheduled time, or a recorded actual time, is malformed."""
    pattern = "'" + SCHEDULE_TIME_TEXT + "'"
    return f"(NOT ({arrival} RLIKE {pattern}) OR ({actual} IS NOT NULL AND NOT ({actual} RLIKE {pattern})))"


def time_key_sql(seconds: str) -> str:
    """SQL of ``time_key``: ``hour * 100 + minute`` of the time of day."""
    day = f"pmod({seconds}, {SECONDS_PER_DAY})"
    return f"CAST(floor({day} / 3600) * 100 + floor(pmod({day}, 3600) / 60) AS INT)"


def minutes_sql(seconds: str) -> str:
    """SQL of ``minutes_decimal``: whole seconds as decimal minutes, halves away from zero."""
    return f"CAST(round(CAST({seconds} AS DECIMAL(20,0)) / 60, 2) AS DECIMAL(10,2))"
