"""Generated calendar and clock dimensions.

Both are built from parameters with ``spark.range``, so their size is bounded
by the period or the day, never by the data; that makes them safe to
broadcast into any fact join.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# English month names, January first.
MONTH_NAMES = (
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
)
# English weekday names, Monday first.
WEEKDAY_NAMES = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")

# Start of each time-of-day band, as (hour, category), in order through the day.
DEFAULT_BANDS: tuple[tuple[int, str], ...] = (
    (0, "night"),
    (6, "morning_peak"),
    (10, "midday"),
    (15, "afternoon_peak"),
    (19, "evening"),
)


def date_key(d: Column) -> Column:
    """``yyyymmdd`` as an integer."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def key_year(id_date: Column | str) -> Column:
    c = F.col(id_date) if isinstance(id_date, str) else id_date
    return F.floor(c / 10000).cast("int")


def key_month(id_date: Column | str) -> Column:
    c = F.col(id_date) if isinstance(id_date, str) else id_date
    return F.pmod(F.floor(c / 100), F.lit(100)).cast("int")


def key_date(id_date: Column | str) -> Column:
    c = F.col(id_date) if isinstance(id_date, str) else id_date
    return F.make_date(key_year(c), key_month(c), F.pmod(c, F.lit(100)).cast("int"))


def iso_weekday(d: Column) -> Column:
    """Monday 1 to Sunday 7."""
    return (F.weekday(d) + 1).cast("smallint")


def calendar_days(spark: SparkSession, start: _dt.date, end: _dt.date) -> DataFrame:
    """One row per day from ``start`` to ``end``, inclusive, as ``full_date``."""
    n = (end - start).days + 1
    return spark.range(n).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("full_date"))


def holiday_names(holidays: DataFrame) -> DataFrame:
    """One holiday name per date: of the distinct trimmed names, the smallest."""
    return holidays.groupBy("full_date").agg(F.min(F.trim("holiday_name")).alias("holiday_name"))


def build_date_dim(
    spark: SparkSession, start: _dt.date, end: _dt.date, holidays: DataFrame | None = None
) -> DataFrame:
    """Calendar dimension: calendar parts, English names, working-day flag, holiday.

    A working day is Monday to Friday and not a holiday.
    """
    days = calendar_days(spark, start, end)
    if holidays is not None:
        days = days.join(holiday_names(holidays), "full_date", "left")
    else:
        days = days.withColumn("holiday_name", F.lit(None).cast("string"))
    d = F.col("full_date")
    months = F.array(*[F.lit(m) for m in MONTH_NAMES])
    weekdays = F.array(*[F.lit(w) for w in WEEKDAY_NAMES])
    dow = iso_weekday(d)
    return days.select(
        date_key(d).alias("id_date"),
        d.alias("full_date"),
        F.dayofmonth(d).cast("smallint").alias("day_of_month"),
        F.month(d).cast("smallint").alias("month"),
        F.element_at(months, F.month(d)).alias("month_name"),
        F.year(d).cast("smallint").alias("year"),
        dow.alias("day_of_week"),
        F.element_at(weekdays, dow.cast("int")).alias("day_of_week_name"),
        ((dow <= 5) & F.col("holiday_name").isNull()).alias("is_working_day"),
        F.col("holiday_name"),
    )


def time_of_day_category(hour: Column, bands: Sequence[tuple[int, str]] = DEFAULT_BANDS) -> Column:
    """Category of the band whose start is the latest at or before ``hour``."""
    ordered = sorted(bands)
    expr = F.lit(None).cast("string")
    for start, name in ordered:
        expr = F.when(hour >= start, F.lit(name)).otherwise(expr)
    return expr


def build_time_dim(spark: SparkSession, bands: Sequence[tuple[int, str]] = DEFAULT_BANDS) -> DataFrame:
    """One row per minute of the day with its time-of-day category."""
    m = spark.range(1440)
    hour = F.floor(F.col("id") / 60).cast("smallint")
    minute = F.pmod(F.col("id"), F.lit(60)).cast("smallint")
    return m.select(
        (hour * 100 + minute).cast("int").alias("id_time"),
        F.format_string("%02d:%02d:00", hour, minute).alias("full_time"),
        hour.alias("hour"),
        minute.alias("minute"),
        time_of_day_category(hour, bands).alias("time_of_day_category"),
    )


def month_members(spark: SparkSession, start: _dt.date, end: _dt.date) -> DataFrame:
    """Every (year, month) of the period with its zero-based ``position``."""
    first = start.year * 12 + start.month - 1
    n = (end.year * 12 + end.month - 1) - first + 1
    return spark.sql(
        f"SELECT CAST(floor(({first} + id) / 12) AS INT) AS year, CAST(pmod({first} + id, 12) + 1 AS INT) AS month, "
        f"CAST(id AS INT) AS position FROM range({n})"
    )


def year_members(spark: SparkSession, start: _dt.date, end: _dt.date) -> DataFrame:
    """Every year of the period with its zero-based ``position``."""
    n = end.year - start.year + 1
    return spark.sql(f"SELECT CAST({start.year} + id AS INT) AS year, CAST(id AS INT) AS position FROM range({n})")
