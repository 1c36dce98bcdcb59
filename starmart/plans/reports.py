"""Analytical reports over the tram-operations star.

Conventions shared by every report:

* a month is the path ``(year, month)`` taken from ``id_date``; months of the
  service period without facts appear where a report lists members, with
  NULL measures (counts included);
* sums treat NULL as 0 and are exact decimal sums, converted to double last;
* ratios are recomputed from sums at each level, never averaged;
* facts are aggregated to the report's grain first; member lists, rankings,
  previous members and shares then work on those few aggregated rows.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.columns import percent_text
from starmart.operators.calendars import (
    DEFAULT_BANDS,
    key_date,
    key_month,
    key_year,
    month_members,
    time_of_day_category,
    year_members,
)
from starmart.operators.olap import (
    bottom_count,
    cube_cells,
    kpi_status,
    labelled_rollup,
    previous_value,
    ranked_first,
    top_count,
    with_empty_members,
    with_total,
)
from starmart.operators.sizing import bounded
from starmart.plans.star import TransitStar
from starmart.sources.warehouse import kept

ON_TIME_MINUTES = 3


# -- measures -------------------------------------------------------------------


def dec_sum(c: str) -> Column:
    """Exact sum with NULL adding 0."""
    return F.sum(F.coalesce(F.col(c), F.lit(0)))


def as_double(c: str | Column) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast("double")


def operation_count() -> Column:
    return F.count(F.lit(1))


def known_delay_count() -> Column:
    return F.count("delay_minutes")


def on_time_count(tolerance: int = ON_TIME_MINUTES) -> Column:
    return F.count_if(F.col("delay_minutes") <= F.lit(tolerance))


def volume(rows: DataFrame) -> Column:
    """Number of facts behind ``rows``: facts themselves, or summary rows that each stand for several."""
    return F.sum("operation_count") if "operation_count" in rows.columns else operation_count()


def malfunction_count() -> Column:
    return F.count_if(F.col("id_malfunction") != -1)


def on_site_count() -> Column:
    return F.count_if((F.col("id_malfunction") != -1) & F.coalesce(F.col("is_on_site_repair"), F.lit(False)))


def pct(numerator: str | Column, denominator: str | Column) -> Column:
    n = F.col(numerator) if isinstance(numerator, str) else numerator
    d = F.col(denominator) if isinstance(denominator, str) else denominator
    return F.try_divide(n.cast("double") * F.lit(100.0), d.cast("double"))


def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """Exact sums divided in double precision; NULL for a 0 or NULL denominator."""
    n = F.col(numerator) if isinstance(numerator, str) else numerator
    d = F.col(denominator) if isinstance(denominator, str) else denominator
    return F.try_divide(n.cast("double"), d.cast("double"))


# -- the month level ------------------------------------------------------------


def facts_of_year(star: TransitStar, year: int) -> DataFrame:
    """Facts of one service year.

    The range on ``service_date`` reaches the stop-time scan (row groups
    outside the year are skipped) and passes the per-call aggregation and the
    trip-run window, whose keys include the service date.
    """
    start, end = f"{year:04d}-01-01", f"{year:04d}-12-31"
    return star.core_facts.where(F.col("service_date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))


def month_cells(star: TransitStar, facts: DataFrame | None = None) -> DataFrame:
    """Exact delay and fact count per month with facts."""
    source = star.core_facts if facts is None else facts
    malfunctions = F.sum("malfunction_count") if "malfunction_count" in source.columns else malfunction_count()
    return (
        source.withColumn("year", key_year("id_date"))
        .withColumn("month", key_month("id_date"))
        .groupBy("year", "month")
        .agg(
            dec_sum("delay_minutes").alias("delay_dec"),
            volume(source).alias("operation_count"),
            malfunctions.alias("malfunctions"),
        )
    )


def month_series(star: TransitStar, year: int | None = None) -> DataFrame:
    """Every month of the service period (or of ``year``) with its ``position`` and measures."""
    months = bounded(month_members(star.spark, star.start, star.end))
    if year is None:
        return with_empty_members(months, month_cells(star), ["year", "month"])
    months = months.where(F.col("year") == year)
    return with_empty_members(months, month_cells(star, facts_of_year(star, year)), ["year", "month"])


def year_series(star: TransitStar) -> DataFrame:
    years = bounded(year_members(star.spark, star.start, star.end))
    cells = (
        star.core_facts.withColumn("year", key_year("id_date"))
        .groupBy("year")
        .agg(dec_sum("delay_minutes").alias("delay_dec"), volume(star.core_facts).alias("operation_count"))
    )
    return with_empty_members(years, cells, ["year"])


def n_months(star: TransitStar) -> int:
    return (star.end.year - star.start.year) * 12 + star.end.month - star.start.month + 1


def top_delay_months(star: TransitStar, n: int = 5) -> DataFrame:
    """The ``n`` months with the most delay, largest first; empty months rank last."""
    top = top_count(month_series(star), n, "delay_dec", ["year", "month"])
    return top.select("year", "month", as_double("delay_dec").alias("delay_minutes"), "rank")


def average_delay_by_month(star: TransitStar, year: int = 2024) -> DataFrame:
    """Delay and delay per operation (sum / all facts) for each month of ``year``."""
    s = month_series(star, year)
    return s.select(
        "year",
        "month",
        as_double("delay_dec").alias("delay_minutes"),
        ratio("delay_dec", "operation_count").alias("avg_delay"),
    )


def operations_by_month(star: TransitStar, year: int = 2025) -> DataFrame:
    """Fact count for each month of ``year``; NULL for a month without facts."""
    s = month_series(star, year)
    return s.select("year", "month", F.col("operation_count").cast("bigint"))


def month_and_previous(star: TransitStar, index: int = 4) -> DataFrame:
    """Delay of the month at zero-based ``index`` and of the month before it."""
    if not 0 <= index < n_months(star):
        return month_series(star).where(F.lit(False)).select(
            "position", "year", "month", as_double("delay_dec").alias("delay_minutes")
        )
    s = month_series(star).where(F.col("position").isin(index - 1, index))
    return s.select("position", "year", "month", as_double("delay_dec").alias("delay_minutes"))


def year_breakdown(star: TransitStar, index: int = 2) -> DataFrame:
    """Monthly delay for the year at zero-based ``index`` of the year list."""
    if not 0 <= index <= star.end.year - star.start.year:
        return month_series(star).where(F.lit(False)).select(
            "year", "month", as_double("delay_dec").alias("delay_minutes")
        )
    s = month_series(star, star.start.year + index)
    return s.select("year", "month", as_double("delay_dec").alias("delay_minutes"))


def quietest_years(star: TransitStar, n: int = 3) -> DataFrame:
    """The ``n`` years with the fewest facts, empty years first."""
    low = bottom_count(year_series(star), n, "operation_count", ["year"])
    return low.select("year", F.col("operation_count").cast("bigint"), "rank")


def delay_share_by_year(star: TransitStar) -> DataFrame:
    """Each year's delay and its share of all delay, with a percent label."""
    s = with_total(year_series(star), "delay_dec")
    share = ratio("delay_dec", "_total")
    return s.select(
        "year",
        as_double("delay_dec").alias("delay_minutes"),
        share.alias("share"),
        F.when(share.isNotNull(), percent_text(F.col("delay_dec"), F.col("_total"))).alias("share_text"),
    )


def delay_kpi_by_month(star: TransitStar, reduction: float = 0.02) -> DataFrame:
    """Monthly delay-reduction KPI: value, goal against the previous month, status."""
    s = month_series(star)
    prev = previous_value("delay_dec", ["position"])
    s = s.withColumn("_prev", prev)
    goal, status = kpi_status(F.col("delay_dec"), F.col("_prev"), reduction)
    return s.select(
        "year",
        "month",
        as_double("delay_dec").alias("kpi_value"),
        goal.cast("double").alias("kpi_goal"),
        status.alias("kpi_status"),
    )


def malfunction_kpi_by_month(star: TransitStar, reduction: float = 0.03) -> DataFrame:
    """Monthly malfunction-reduction KPI over malfunction fact counts."""
    s = month_series(star)
    s = s.withColumn("_prev", previous_value("malfunctions", ["position"]))
    goal, status = kpi_status(
        F.col("malfunctions").cast("decimal(20,0)"), F.col("_prev").cast("decimal(20,0)"), reduction
    )
    return s.select(
        "year",
        "month",
        F.col("malfunctions").cast("bigint").alias("kpi_value"),
        goal.cast("double").alias("kpi_goal"),
        status.alias("kpi_status"),
    )


def months_over_threshold(star: TransitStar, minutes: float = 200000) -> DataFrame:
    """Months whose delay is strictly above ``minutes``."""
    cells = month_cells(star).where(F.col("delay_dec") > F.lit(minutes).cast("decimal(20,2)"))
    return cells.select("year", "month", as_double("delay_dec").alias("delay_minutes"))


def delay_and_volume(star: TransitStar) -> DataFrame:
    """Delay and fact count for every month that has facts."""
    return month_cells(star).select(
        "year", "month", as_double("delay_dec").alias("delay_minutes"), F.col("operation_count").cast("bigint")
    )


SUMMARY_REPORTS = (
    top_delay_months, average_delay_by_month, operations_by_month, month_and_previous, year_breakdown,
    quietest_years, delay_share_by_year, delay_kpi_by_month, months_over_threshold, delay_and_volume,
)
REPORT_COLUMNS = (
    "report string, year int, month int, position int, rank int, delay_minutes double, operation_count bigint, "
    "avg_delay double, share double, share_text string, kpi_value double, kpi_goal double, kpi_status int"
)


def reports_from_summary(summary: DataFrame, start: _dt.date, end: _dt.date) -> DataFrame:
    """The monthly and yearly reports over the daily summary, one below the other.

    The summary's sums are exact to the hundredth of a minute, so they are
    compared and ranked as decimals, like the facts.
    """
    rows = summary.withColumn("delay_minutes", F.col("delay_minutes").cast("decimal(20,2)")).withColumn(
        "service_date", F.to_date(F.col("id_date").cast("string"), "yyyyMMdd")
    )
    star = TransitStar(facts=rows, start=start, end=end)
    answers = summary.sparkSession.createDataFrame([], REPORT_COLUMNS)
    for report in SUMMARY_REPORTS:
        answer = report(star).withColumn("report", F.lit(report.__name__))
        answers = answers.unionByName(answer, allowMissingColumns=True)
    return answers.select(*[F.col(c.split()[0]).cast(c.split()[1]) for c in REPORT_COLUMNS.split(", ")])


def delay_trend(star: TransitStar) -> DataFrame:
    """Monthly delay with the previous month's and the change."""
    s = month_series(star).withColumn("_prev", previous_value("delay_dec", ["position"]))
    return s.select(
        "year",
        "month",
        as_double("delay_dec").alias("delay_minutes"),
        as_double("_prev").alias("previous_delay"),
        (F.col("delay_dec") - F.col("_prev")).cast("double").alias("change"),
    )


def yoy_month_change(star: TransitStar, years: tuple[int, ...] = (2024, 2025)) -> DataFrame:
    """Each month of ``years`` against the same month one year earlier."""
    # The series lists every month of every year, so a month's predecessor is a year older.
    s = month_series(star).withColumn("_prior", previous_value("delay_dec", ["year"], ["month"]))
    cur = s.where(F.col("year").isin(*years))
    change = F.try_divide(
        (F.col("delay_dec") - F.col("_prior")).cast("double") * F.lit(100.0),
        F.nullif(F.col("_prior"), F.lit(0)).cast("double"),
    )
    return cur.select(
        "year",
        "month",
        as_double("delay_dec").alias("delay_minutes"),
        as_double("_prior").alias("prior_year_delay"),
        change.cast("double").alias("change_pct"),
    )


def ytd_cumulative_delay(star: TransitStar) -> DataFrame:
    """Year-to-date running delay; NULL while every month so far that year is empty."""
    w = Window.partitionBy("year").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    s = month_series(star)
    return s.select(
        "year",
        "month",
        as_double("delay_dec").alias("delay_minutes"),
        F.sum("delay_dec").over(w).cast("double").alias("ytd_delay"),
    )


def sliced_month_delay(
    star: TransitStar, bands: tuple[tuple[int, int], ...] = ((600, 959), (1500, 1859))
) -> DataFrame:
    """Monthly delay over facts on working days within the given ``id_time`` bands."""
    working = star.dates.where(F.col("is_working_day")).select("id_date")
    in_band = F.lit(False)
    for lo, hi in bands:
        in_band = in_band | F.col("id_time").between(lo, hi)
    sliced = star.core_facts.where(in_band).join(bounded(working), "id_date", "left_semi")
    cells = (
        sliced.withColumn("year", key_year("id_date"))
        .withColumn("month", key_month("id_date"))
        .groupBy("year", "month")
        .agg(dec_sum("delay_minutes").alias("delay_dec"), operation_count().alias("operation_count"))
    )
    months = bounded(month_members(star.spark, star.start, star.end))
    return with_empty_members(months, cells, ["year", "month"]).select(
        "year", "month", as_double("delay_dec").alias("delay_minutes"), F.col("operation_count").cast("bigint")
    )


def holiday_vs_working_day(star: TransitStar) -> DataFrame:
    """Delay and volume on holidays, weekends and working days, per calendar day."""
    day_type = (
        F.when(F.col("holiday_name").isNotNull(), "holiday")
        .when(F.col("day_of_week") >= 6, "weekend")
        .otherwise("working")
    )
    days = star.dates.select("id_date", day_type.alias("day_type"))
    per_day = star.core_facts.groupBy("id_date").agg(
        dec_sum("delay_minutes").alias("_delay"), operation_count().alias("_ops")
    )
    joined = bounded(days).join(per_day, "id_date", "left")
    out = joined.groupBy("day_type").agg(
        F.count(F.lit(1)).alias("days"),
        F.coalesce(F.sum("_ops"), F.lit(0)).alias("operation_count"),
        F.coalesce(F.sum("_delay"), F.lit(0)).alias("_delay"),
    )
    return out.select(
        "day_type",
        F.col("days").cast("bigint"),
        F.col("operation_count").cast("bigint"),
        as_double("_delay").alias("delay_minutes"),
        ratio("_delay", "days").alias("delay_per_day"),
    )


# -- hierarchies and cubes ------------------------------------------------------


def calendar_rollup(star: TransitStar) -> DataFrame:
    """Delay and count at every calendar level: all, year, month, day."""
    f = star.core_facts.select(
        key_year("id_date").alias("year"),
        key_month("id_date").alias("month"),
        F.pmod(F.col("id_date"), F.lit(100)).cast("int").alias("day_of_month"),
        "delay_minutes",
    )
    r = labelled_rollup(
        f,
        ["year", "month", "day_of_month"],
        [dec_sum("delay_minutes").alias("_delay"), operation_count().alias("operation_count")],
        ["all", "year", "month", "day"],
    )
    return r.select(
        "level", "year", "month", "day_of_month", as_double("_delay").alias("delay_minutes"),
        F.col("operation_count").cast("bigint"),
    )


def _with_time_category(facts: DataFrame, bands=DEFAULT_BANDS) -> DataFrame:
    hour = F.floor(F.col("id_time") / 100).cast("int")
    return facts.withColumn("hour", hour).withColumn("time_of_day_category", time_of_day_category(hour, bands))


def time_of_day_rollup(star: TransitStar) -> DataFrame:
    """Delay and count by time-of-day category and hour, with subtotals."""
    f = _with_time_category(star.core_facts)
    r = labelled_rollup(
        f,
        ["time_of_day_category", "hour"],
        [dec_sum("delay_minutes").alias("_delay"), operation_count().alias("operation_count")],
        ["all", "category", "hour"],
    )
    return r.select(
        "level", "time_of_day_category", "hour", as_double("_delay").alias("delay_minutes"),
        F.col("operation_count").cast("bigint"),
    )


def cube_totals(star: TransitStar) -> DataFrame:
    """Cells and all subtotals across year, route and time-of-day category."""
    f = _with_time_category(star.core_facts).withColumn("year", key_year("id_date"))
    c = cube_cells(
        f,
        ["year", "id_route", "time_of_day_category"],
        [dec_sum("delay_minutes").alias("_delay"), operation_count().alias("operation_count")],
    )
    return c.select(
        "year", "id_route", "time_of_day_category", "grouping_id", as_double("_delay").alias("delay_minutes"),
        F.col("operation_count").cast("bigint"),
    )


# -- other dimensions -----------------------------------------------------------


def _delay_profile(grouped) -> DataFrame:
    return grouped.agg(
        operation_count().alias("operation_count"),
        dec_sum("delay_minutes").alias("_delay"),
        known_delay_count().alias("_known"),
        on_time_count().alias("_on_time"),
    )


def _profile_columns(key: str) -> list[Column]:
    return [
        F.col(key),
        F.col("operation_count").cast("bigint"),
        as_double("_delay").alias("delay_minutes"),
        ratio("_delay", "operation_count").alias("avg_delay"),
        pct("_on_time", "_known").alias("punctuality_pct"),
    ]


def _with_weather(star: TransitStar, weather: DataFrame) -> DataFrame:
    """Core facts with the weather at the stop's district on the service date, ``unknown`` where none is recorded."""
    obs = weather.select(
        F.col("full_date").alias("_day"),
        F.col("district").alias("_district"),
        F.lower(F.trim("weather_condition")).alias("_condition"),
    ).groupBy("_day", "_district").agg(F.min("_condition").alias("_condition"))
    stops = star.stops.select(F.col("id_stop"), F.col("district").alias("_district"))
    return (
        star.core_facts.withColumn("_day", key_date("id_date"))
        .join(stops, "id_stop", "left")
        .join(obs, ["_day", "_district"], "left")
        .withColumn("weather_condition", F.coalesce(F.col("_condition"), F.lit("unknown")))
    )


def delay_vs_weather(star: TransitStar, weather: DataFrame) -> DataFrame:
    """Delay and punctuality by the weather at the stop's district on the service date."""
    f = _with_weather(star, weather)
    return _delay_profile(f.groupBy("weather_condition")).select(*_profile_columns("weather_condition"))


def delay_by_driver_experience(star: TransitStar) -> DataFrame:
    """Delay and punctuality by the experience category of the driver version in force."""
    versions = star.drivers.select("id_driver", F.col("experience_category").alias("_category"))
    f = star.facts.join(versions, "id_driver", "left").withColumn(
        "experience_category",
        F.when(F.col("id_driver") == -1, "unknown").otherwise(F.coalesce(F.col("_category"), F.lit("unknown"))),
    )
    return _delay_profile(f.groupBy("experience_category")).select(*_profile_columns("experience_category"))


def delay_by_district_weekday(star: TransitStar) -> DataFrame:
    """Delay by stop district and day of week (Monday 1)."""
    stops = star.stops.select("id_stop", "district")
    f = star.core_facts.join(stops, "id_stop", "left").withColumn(
        "day_of_week", (F.weekday(key_date("id_date")) + 1).cast("int")
    )
    g = f.groupBy("district", "day_of_week").agg(
        dec_sum("delay_minutes").alias("_delay"), operation_count().alias("operation_count")
    )
    return g.select(
        "district",
        "day_of_week",
        as_double("_delay").alias("delay_minutes"),
        F.col("operation_count").cast("bigint"),
        ratio("_delay", "operation_count").alias("avg_delay"),
    )


def top_delay_stops(star: TransitStar, n: int = 10) -> DataFrame:
    """The ``n`` stops with the most delay, ties by stop id."""
    cells = star.core_facts.groupBy("id_stop").agg(
        dec_sum("delay_minutes").alias("_delay"), operation_count().alias("operation_count")
    )
    top = top_count(cells, n, "_delay", ["id_stop"])
    names = star.stops.select("id_stop", "stop_name")
    return top.join(names, "id_stop", "left").select(
        "rank", "id_stop", "stop_name", as_double("_delay").alias("delay_minutes"),
        F.col("operation_count").cast("bigint"),
    )


def bottom_volume_stops(star: TransitStar, n: int = 10) -> DataFrame:
    """The ``n`` stops with the fewest facts, stops without any first."""
    cells = star.core_facts.groupBy("id_stop").agg(operation_count().alias("operation_count"))
    all_stops = star.stops.select("id_stop").join(cells, "id_stop", "left")
    low = bottom_count(all_stops, n, "operation_count", ["id_stop"])
    return low.select("rank", "id_stop", F.col("operation_count").cast("bigint"))


def route_delay_share(star: TransitStar) -> DataFrame:
    """Each line's delay and its share of all delay."""
    cells = star.core_facts.groupBy("id_route").agg(dec_sum("delay_minutes").alias("_delay"))
    s = with_total(cells, "_delay")
    share = ratio("_delay", "_total")
    return s.select(
        "id_route",
        as_double("_delay").alias("delay_minutes"),
        share.alias("share"),
        F.when(share.isNotNull(), percent_text(F.col("_delay"), F.col("_total"))).alias("share_text"),
    )


def punctuality_by_route(star: TransitStar) -> DataFrame:
    """Share of on-time calls (delay at most 3 minutes, early included) per line."""
    g = star.core_facts.groupBy("id_route").agg(known_delay_count().alias("known"), on_time_count().alias("on_time"))
    names = star.routes.select("id_route", "route_short_name")
    return g.join(names, "id_route", "left").select(
        "id_route",
        "route_short_name",
        F.col("known").cast("bigint").alias("known_delay_count"),
        F.col("on_time").cast("bigint").alias("on_time_count"),
        pct("on_time", "known").alias("punctuality_pct"),
    )


def _malfunction_facts_by_type(star: TransitStar) -> DataFrame:
    types = star.malfunctions.select("id_malfunction", "malfunction_type")
    return star.core_facts.where(F.col("id_malfunction") != -1).join(types, "id_malfunction", "inner")


def malfunction_distribution(star: TransitStar) -> DataFrame:
    """Malfunction count, share, repair time and caused delay per malfunction type."""
    f = _malfunction_facts_by_type(star)
    g = f.groupBy("malfunction_type").agg(
        operation_count().alias("malfunction_count"),
        F.sum(F.coalesce(F.col("repair_duration_minutes").cast("bigint"), F.lit(0))).alias("repair"),
        dec_sum("delay_caused_minutes").alias("_caused"),
    )
    s = with_total(g, "malfunction_count")
    return s.select(
        "malfunction_type",
        F.col("malfunction_count").cast("bigint"),
        ratio("malfunction_count", "_total").alias("share"),
        F.col("repair").cast("bigint").alias("repair_duration_minutes"),
        as_double("_caused").alias("delay_caused_minutes"),
    )


def on_site_repair_by_type(star: TransitStar) -> DataFrame:
    """Share of malfunctions repaired on site per malfunction type."""
    f = _malfunction_facts_by_type(star)
    g = f.groupBy("malfunction_type").agg(
        operation_count().alias("malfunction_count"),
        F.count_if(F.coalesce(F.col("is_on_site_repair"), F.lit(False))).alias("on_site_count"),
    )
    return g.select(
        "malfunction_type",
        F.col("malfunction_count").cast("bigint"),
        F.col("on_site_count").cast("bigint"),
        pct("on_site_count", "malfunction_count").alias("on_site_repair_pct"),
    )


def filtered_summary(
    star: TransitStar, year: int = 2024, route_short_name: str = "1", id_stop: int = 10007
) -> DataFrame:
    """All measures over the facts of one year, line and stop."""
    routes = star.routes.where(F.col("route_short_name") == route_short_name).select("id_route")
    f = facts_of_year(star, year).where(F.col("id_stop") == id_stop).join(routes, "id_route", "left_semi")
    g = f.agg(
        F.sum("delay_minutes").alias("_delay"),
        F.sum("planned_travel_time_minutes").alias("_planned"),
        F.sum("delay_caused_minutes").alias("_caused"),
        F.sum(F.col("repair_duration_minutes").cast("bigint")).alias("_repair"),
        operation_count().alias("operation_count"),
        known_delay_count().alias("_known"),
        on_time_count().alias("_on_time"),
        malfunction_count().alias("_malf"),
        on_site_count().alias("_on_site"),
    )
    some = F.col("operation_count") > 0

    def summed(c: str) -> Column:
        return F.when(some, F.coalesce(F.col(c), F.lit(0)))

    return g.select(
        summed("_delay").cast("double").alias("delay_minutes"),
        summed("_planned").cast("double").alias("planned_travel_time_minutes"),
        summed("_caused").cast("double").alias("delay_caused_minutes"),
        summed("_repair").cast("bigint").alias("repair_duration_minutes"),
        F.col("operation_count").cast("bigint"),
        pct("_on_time", "_known").alias("punctuality_pct"),
        pct("_on_site", "_malf").alias("on_site_repair_pct"),
    )


def malfunctions_by_tram_age(star: TransitStar) -> DataFrame:
    """Malfunctions per 1000 facts by tram age band at the time of service."""
    trams = star.trams.select(F.col("id_tram").cast("bigint").alias("id_tram"), "production_year")
    f = star.facts.join(trams, "id_tram", "left")
    age = key_year("id_date") - F.col("production_year")
    band = (
        F.when((F.col("id_tram") == -1) | age.isNull(), "unknown")
        .when(age < 10, "0-9")
        .when(age < 20, "10-19")
        .when(age < 30, "20-29")
        .otherwise("30+")
    )
    g = f.withColumn("age_band", band).groupBy("age_band").agg(
        operation_count().alias("operation_count"), malfunction_count().alias("malfunction_count")
    )
    return g.select(
        "age_band",
        F.col("operation_count").cast("bigint"),
        F.col("malfunction_count").cast("bigint"),
        F.try_divide(F.col("malfunction_count") * F.lit(1000.0), F.col("operation_count")).alias("per_1000"),
    )


def repair_time_by_model(star: TransitStar) -> DataFrame:
    """Malfunction count and repair time per tram model."""
    trams = star.trams.select(F.col("id_tram").cast("bigint").alias("id_tram"), "model")
    f = star.facts.where((F.col("id_malfunction") != -1) & (F.col("id_tram") != -1)).join(trams, "id_tram", "inner")
    g = f.groupBy("model").agg(
        operation_count().alias("malfunction_count"),
        F.sum(F.coalesce(F.col("repair_duration_minutes").cast("bigint"), F.lit(0))).alias("repair"),
        F.count("repair_duration_minutes").alias("_with_repair"),
    )
    return g.select(
        "model",
        F.col("malfunction_count").cast("bigint"),
        F.col("repair").cast("bigint").alias("repair_duration_minutes"),
        F.try_divide(F.col("repair").cast("double"), F.col("_with_repair")).alias("avg_repair"),
    )


def _with_direction(star: TransitStar) -> DataFrame:
    trips = star.trips.select(
        F.col("id_trip"), F.col("direction_id").cast("smallint").alias("direction_id")
    )
    return star.core_facts.join(trips, "id_trip", "left")


def delay_growth_along_trip(star: TransitStar) -> DataFrame:
    """Mean known delay at each stop position per line and direction."""
    g = _with_direction(star).groupBy("id_route", "direction_id", "stop_sequence").agg(
        operation_count().alias("calls"),
        known_delay_count().alias("known"),
        F.sum("delay_minutes").alias("_known_sum"),
    )
    return g.select(
        "id_route",
        "direction_id",
        "stop_sequence",
        F.col("calls").cast("bigint"),
        F.col("known").cast("bigint").alias("known_delay_count"),
        ratio("_known_sum", "known").alias("mean_delay"),
    )


def route_direction_balance(star: TransitStar) -> DataFrame:
    """Facts and delay per direction of each line."""
    g = _with_direction(star).groupBy("id_route", "direction_id").agg(
        operation_count().alias("operation_count"), dec_sum("delay_minutes").alias("_delay")
    )
    return g.select(
        "id_route",
        "direction_id",
        F.col("operation_count").cast("bigint"),
        as_double("_delay").alias("delay_minutes"),
        ratio("_delay", "operation_count").alias("avg_delay"),
    )


def wheelchair_service_share(star: TransitStar) -> DataFrame:
    """Share of each line's facts run by wheelchair-accessible trips."""
    trips = star.trips.select("id_trip", F.col("wheelchair_accessible").alias("_accessible"))
    f = star.core_facts.join(trips, "id_trip", "left")
    g = f.groupBy("id_route").agg(
        operation_count().alias("operation_count"),
        F.count_if(F.coalesce(F.col("_accessible"), F.lit(False))).alias("accessible_count"),
    )
    return g.select(
        "id_route",
        F.col("operation_count").cast("bigint"),
        F.col("accessible_count").cast("bigint"),
        F.try_divide(F.col("accessible_count").cast("double"), F.col("operation_count")).alias("accessible_share"),
    )


def segment_travel_time(star: TransitStar) -> DataFrame:
    """Planned against actual travel time between consecutive facts of a trip run.

    The previous fact comes from a window over one trip run, bounded by its
    stops; the result aggregates per (from_stop, to_stop) with map-side
    combining, so a busy stop pair does not gather raw rows on one task.
    """
    # The trip run by service date, as in the fact build: its rows already lie together.
    run = Window.partitionBy("id_trip", "service_date").orderBy("stop_sequence")
    f = star.core_facts.select(
        "id_trip",
        "id_date",
        "stop_sequence",
        "id_stop",
        "planned_travel_time_minutes",
        "actual_seconds",
        F.lag("id_stop").over(run).alias("from_stop"),
        F.lag("actual_seconds").over(run).alias("_prev_actual"),
    ).where(F.col("from_stop").isNotNull())
    actual = (F.col("actual_seconds") - F.col("_prev_actual")) / F.lit(60.0)
    g = f.groupBy("from_stop", F.col("id_stop").alias("to_stop")).agg(
        operation_count().alias("segments"),
        F.sum("planned_travel_time_minutes").alias("_planned_sum"),
        F.count("planned_travel_time_minutes").alias("_planned_n"),
        F.avg(actual).alias("avg_actual"),
    )
    return g.select(
        F.col("from_stop").cast("bigint"),
        F.col("to_stop").cast("bigint"),
        F.col("segments").cast("bigint"),
        ratio("_planned_sum", "_planned_n").alias("avg_planned"),
        "avg_actual",
    )


def headway_regularity(star: TransitStar) -> DataFrame:
    """Passengers' average wait under actual and under scheduled gaps between a line's trams, per stop and direction.

    A passenger arriving at random waits half the gap met, and long gaps are met
    more often: the sum of squared gaps over twice their sum. Gaps lie within one
    service date, so each window is bounded by a day's trams at one stop. Sums
    are taken in whole seconds and are exact.
    """
    place = ["id_route", "direction_id", "id_stop"]
    visits = _with_direction(star).where(F.col("delay_minutes").isNotNull())

    def gap(arrival: str) -> Column:
        order = Window.partitionBy(*place, "service_date").orderBy(arrival)
        return (F.col(arrival) - F.lag(arrival).over(order)).cast("decimal(20,0)")

    gaps = visits.select(*place, gap("scheduled_seconds").alias("planned"), gap("actual_seconds").alias("actual"))
    sums = gaps.groupBy(*place).agg(
        F.count("actual").alias("gaps"),
        *[F.try_divide(F.sum(F.col(c) * F.col(c)).cast("double"), F.sum(c).cast("double") * 120).alias(c) for c in ("planned", "actual")],
    )
    return sums.where("gaps > 0").select(
        *place, "gaps", F.col("planned").alias("scheduled_wait"), F.col("actual").alias("actual_wait"),
        F.try_divide("actual", "planned").alias("wait_ratio"),
    )


def predict_call_delay(star: TransitStar, weather: DataFrame, first_day: _dt.date, min_calls: int = 30) -> DataFrame:
    """Each call's delay from ``first_day`` on, predicted from the calls before that day.

    The prediction is the median earlier delay at the same stop position, hour
    and weather; where fewer than ``min_calls`` such calls are known, hour and
    then weather are left out, and last the position. Medians keep the absolute
    error low, as a few very long delays do not move them. Nothing of the
    predicted days is used but their timetable and weather.
    """
    calls = _with_weather(star, weather).withColumn("hour", F.floor(F.col("id_time") / 100).cast("int"))
    levels = [["stop_sequence", "weather_condition", "hour"], ["stop_sequence", "weather_condition"], ["stop_sequence"], []]
    earlier = calls.where((F.col("service_date") < F.lit(first_day)) & F.col("delay_minutes").isNotNull())
    medians = kept(
        earlier.groupingSets([[F.col(c) for c in level] for level in levels], *levels[0]).agg(
            F.grouping_id().alias("level"), F.count(F.lit(1)).alias("calls"),
            F.percentile_approx(F.col("delay_minutes").cast("double"), 0.5, 10000).alias("median"),
        ),
        "delay-medians",
    )
    out = calls.where(F.col("service_date") >= F.lit(first_day))
    for i, level in enumerate(levels):
        # The grouping number has one bit for each column left out.
        known = medians.where((F.col("level") == 2**i - 1) & (F.col("calls") >= (min_calls if level else 1)))
        known = known.select(*level, F.col("median").alias(f"_median{i}"))
        out = out.join(known, level, "left") if level else out.join(known, how="left")
    return out.select(
        "id_trip", "id_date", "stop_sequence", "delay_minutes",
        F.coalesce(*[f"_median{i}" for i in range(len(levels))]).alias("predicted_minutes"),
    )


def trip_end_delay(star: TransitStar) -> DataFrame:
    """Delay at the last recorded stop of each trip run."""
    g = star.core_facts.groupBy("id_trip", "id_date").agg(
        F.max("stop_sequence").alias("last_stop_sequence"),
        F.max_by("delay_minutes", "stop_sequence").alias("end_delay_minutes"),
    )
    return g.select(
        "id_trip",
        "id_date",
        F.col("last_stop_sequence").cast("smallint"),
        F.col("end_delay_minutes").cast("decimal(10,2)"),
    )


def route_month_kpi(star: TransitStar, reduction: float = 0.02) -> DataFrame:
    """The monthly delay-reduction KPI for every line with facts.

    A line's cells become one map, at most one entry per month of the service
    period, from which every month takes its value.
    """
    cells = (
        star.facts_by_month()
        .groupBy("id_route", (F.col("year") * 100 + F.col("month")).cast("int").alias("_month"))
        .agg(dec_sum("delay_minutes").alias("delay_dec"))
    )
    routes = cells.groupBy("id_route").agg(F.map_from_entries(F.collect_list(F.struct("_month", "delay_dec"))).alias("_cells"))
    months = bounded(month_members(star.spark, star.start, star.end))
    month = (F.col("year") * 100 + F.col("month")).cast("int")
    s = routes.crossJoin(months).withColumn("delay_dec", F.try_element_at("_cells", month))
    s = s.withColumn("_prev", previous_value("delay_dec", ["position"], ["id_route"]))
    goal, status = kpi_status(F.col("delay_dec"), F.col("_prev"), reduction)
    return s.select(
        "id_route",
        "year",
        "month",
        as_double("delay_dec").alias("kpi_value"),
        goal.cast("double").alias("kpi_goal"),
        status.alias("kpi_status"),
    )


def repeat_malfunction_trams(star: TransitStar, within_days: int = 30) -> DataFrame:
    """Trams with a malfunction within ``within_days`` days of their previous one.

    In (date, trip, stop) order a fact's predecessor is on the same day, which
    makes it a repeat, unless it is the day's first fact; that one's
    predecessor is the last fact of the tram's previous malfunction day. So
    the facts are first counted per (tram, day), combined map-side, and the
    window runs over each tram's distinct malfunction days: at most the days
    of the service period, however many facts one tram has.
    """
    days = (
        star.facts.where((F.col("id_malfunction") != -1) & (F.col("id_tram") != -1))
        .groupBy("id_tram", key_date("id_date").alias("_day"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    prev_day = F.lag("_day").over(Window.partitionBy("id_tram").orderBy("_day"))
    gap_repeat = F.coalesce(F.datediff("_day", prev_day) <= within_days, F.lit(False)).cast("int")
    flagged = days.withColumn("_repeats", F.col("_n") - 1 + gap_repeat)
    g = flagged.groupBy("id_tram").agg(
        F.sum("_n").alias("malfunction_count"),
        F.sum("_repeats").alias("repeat_count"),
        F.min("_day").alias("first_date"),
        F.max("_day").alias("last_date"),
    )
    return g.where(F.col("repeat_count") > 0).select(
        F.col("id_tram").cast("bigint"),
        F.col("malfunction_count").cast("bigint"),
        F.col("repeat_count").cast("bigint"),
        "first_date",
        "last_date",
    )


def driver_punctuality_ranking(star: TransitStar, n: int = 20, min_known: int = 100) -> DataFrame:
    """The ``n`` most punctual drivers with at least ``min_known`` known delays."""
    people = star.drivers.select("id_driver", "driver_pesel")
    f = star.facts.where(F.col("id_driver") != -1).join(people, "id_driver", "inner")
    g = f.groupBy("driver_pesel").agg(known_delay_count().alias("known"), on_time_count().alias("on_time"))
    g = g.where(F.col("known") >= min_known).withColumn("punctuality_pct", pct("on_time", "known"))
    top = ranked_first(g, n, [F.col("punctuality_pct").desc_nulls_last(), F.col("driver_pesel").asc()])
    return top.select(
        "rank", "driver_pesel", F.col("known").cast("bigint").alias("known_delay_count"), "punctuality_pct"
    )


def stop_volume_by_hour(star: TransitStar) -> DataFrame:
    """Facts and delay per stop and scheduled hour of the day."""
    g = star.core_facts.groupBy("id_stop", F.floor(F.col("id_time") / 100).cast("int").alias("hour")).agg(
        operation_count().alias("operation_count"), dec_sum("delay_minutes").alias("_delay")
    )
    return g.select(
        "id_stop", "hour", F.col("operation_count").cast("bigint"), as_double("_delay").alias("delay_minutes")
    )


# -- approximate answers -------------------------------------------------------


def approx_delay_quantiles_by_route(star: TransitStar, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of known delays per line.

    ``percentile_approx`` keeps a mergeable sketch per group, combined
    map-side, with rank error at most ``1 / accuracy`` of the group size.
    """
    known = star.core_facts.where(F.col("delay_minutes").isNotNull())
    q = F.percentile_approx(F.col("delay_minutes").cast("double"), [0.5, 0.9, 0.99], accuracy)
    g = known.groupBy("id_route").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return g.select(
        "id_route",
        F.col("n").cast("bigint"),
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def approx_distinct_trips_per_stop(star: TransitStar, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the distinct trips serving each stop."""
    return star.core_facts.groupBy("id_stop").agg(
        F.approx_count_distinct("id_trip", rsd).cast("bigint").alias("distinct_trips")
    )


def approx_top_delay_stops(star: TransitStar, min_share: float = 0.05) -> DataFrame:
    """Stops carrying at least ``min_share`` of all delay.

    Per-stop sums are one map-side combined aggregation, so the answer is
    exact at the cost of an approximate one; the total adds up those sums.
    """
    cells = star.core_facts.groupBy("id_stop").agg(dec_sum("delay_minutes").alias("_delay"))
    s = with_total(cells, "_delay")
    share = F.try_divide(F.col("_delay"), F.nullif(F.col("_total"), F.lit(0)))
    return s.where(share >= F.lit(min_share)).select(
        F.col("id_stop").cast("bigint"), as_double("_delay").alias("delay_minutes")
    )

