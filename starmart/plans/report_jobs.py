"""Report jobs: read the raw sources in ``folder``, build the star, answer one question.

Each job takes ``(spark, folder)`` and returns a lazy DataFrame. The star is
derived from the sources inside the job, so a job's work grows with the
sources it reads.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starmart.operators.model import aggregate_by
from starmart.plans import connections, disruptions, reports, timetable
from starmart.plans.star import build_star, star_from_folder, transit_model
from starmart.sources.transit import read_transit_sources
from starmart.sources.warehouse import kept


def aggregate_by_attributes(
    spark: SparkSession,
    folder: str,
    attributes: Sequence[str] = ("time_of_day_category", "model", "experience_category"),
    measures: Sequence[str] = (
        "delay_minutes", "planned_travel_time_minutes", "delay_caused_minutes", "repair_duration_minutes",
        "operation_count",
    ),
) -> DataFrame:
    """Measures by any attributes of any dimensions; unknown names raise ``KeyError``."""
    return aggregate_by(transit_model(star_from_folder(spark, folder)), attributes, measures)


def top_delay_months(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_delay_months(star_from_folder(spark, folder), n=5)


def average_delay_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return reports.average_delay_by_month(star_from_folder(spark, folder), year=2024)


def operations_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return reports.operations_by_month(star_from_folder(spark, folder), year=2025)


def month_and_previous(spark: SparkSession, folder: str) -> DataFrame:
    return reports.month_and_previous(star_from_folder(spark, folder), index=4)


def year_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    return reports.year_breakdown(star_from_folder(spark, folder), index=2)


def quietest_years(spark: SparkSession, folder: str) -> DataFrame:
    return reports.quietest_years(star_from_folder(spark, folder), n=3)


def delay_share_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return reports.delay_share_by_year(star_from_folder(spark, folder))


def delay_kpi_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return reports.delay_kpi_by_month(star_from_folder(spark, folder), reduction=0.02)


def months_over_threshold(spark: SparkSession, folder: str) -> DataFrame:
    return reports.months_over_threshold(star_from_folder(spark, folder), minutes=200000)


def delay_and_volume(spark: SparkSession, folder: str) -> DataFrame:
    return reports.delay_and_volume(star_from_folder(spark, folder))


def delay_trend(spark: SparkSession, folder: str) -> DataFrame:
    return reports.delay_trend(star_from_folder(spark, folder))


def malfunction_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return reports.malfunction_distribution(star_from_folder(spark, folder))


def filtered_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.filtered_summary(star_from_folder(spark, folder), year=2024, route_short_name="1", id_stop=10007)


def malfunction_kpi_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return reports.malfunction_kpi_by_month(star_from_folder(spark, folder), reduction=0.03)


def punctuality_by_route(spark: SparkSession, folder: str) -> DataFrame:
    return reports.punctuality_by_route(star_from_folder(spark, folder))


def on_site_repair_by_type(spark: SparkSession, folder: str) -> DataFrame:
    return reports.on_site_repair_by_type(star_from_folder(spark, folder))


def calendar_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return reports.calendar_rollup(star_from_folder(spark, folder))


def time_of_day_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return reports.time_of_day_rollup(star_from_folder(spark, folder))


def cube_totals(spark: SparkSession, folder: str) -> DataFrame:
    return reports.cube_totals(star_from_folder(spark, folder))


def delay_by_district_weekday(spark: SparkSession, folder: str) -> DataFrame:
    return reports.delay_by_district_weekday(star_from_folder(spark, folder))


def delay_vs_weather(spark: SparkSession, folder: str) -> DataFrame:
    src = read_transit_sources(spark, folder)
    return reports.delay_vs_weather(build_star(spark, src), src.weather)


def top_delay_stops(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_delay_stops(star_from_folder(spark, folder), n=10)


def bottom_volume_stops(spark: SparkSession, folder: str) -> DataFrame:
    return reports.bottom_volume_stops(star_from_folder(spark, folder), n=10)


def route_delay_share(spark: SparkSession, folder: str) -> DataFrame:
    return reports.route_delay_share(star_from_folder(spark, folder))


def sliced_month_delay(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sliced_month_delay(star_from_folder(spark, folder))


def delay_by_driver_experience(spark: SparkSession, folder: str) -> DataFrame:
    return reports.delay_by_driver_experience(star_from_folder(spark, folder))


def malfunctions_by_tram_age(spark: SparkSession, folder: str) -> DataFrame:
    return reports.malfunctions_by_tram_age(star_from_folder(spark, folder))


def repair_time_by_model(spark: SparkSession, folder: str) -> DataFrame:
    return reports.repair_time_by_model(star_from_folder(spark, folder))


def delay_growth_along_trip(spark: SparkSession, folder: str) -> DataFrame:
    return reports.delay_growth_along_trip(star_from_folder(spark, folder))


def segment_travel_time(spark: SparkSession, folder: str) -> DataFrame:
    return reports.segment_travel_time(star_from_folder(spark, folder))


def headway_regularity(spark: SparkSession, folder: str) -> DataFrame:
    return reports.headway_regularity(star_from_folder(spark, folder))


def predict_call_delay(spark: SparkSession, folder: str) -> DataFrame:
    src = read_transit_sources(spark, folder)
    return reports.predict_call_delay(build_star(spark, src), src.weather, first_day=date(2025, 1, 1))


def trip_end_delay(spark: SparkSession, folder: str) -> DataFrame:
    return reports.trip_end_delay(star_from_folder(spark, folder))


def holiday_vs_working_day(spark: SparkSession, folder: str) -> DataFrame:
    return reports.holiday_vs_working_day(star_from_folder(spark, folder))


def yoy_month_change(spark: SparkSession, folder: str) -> DataFrame:
    return reports.yoy_month_change(star_from_folder(spark, folder))


def ytd_cumulative_delay(spark: SparkSession, folder: str) -> DataFrame:
    return reports.ytd_cumulative_delay(star_from_folder(spark, folder))


def route_month_kpi(spark: SparkSession, folder: str) -> DataFrame:
    return reports.route_month_kpi(star_from_folder(spark, folder), reduction=0.02)


def repeat_malfunction_trams(spark: SparkSession, folder: str) -> DataFrame:
    return reports.repeat_malfunction_trams(star_from_folder(spark, folder), within_days=30)


def driver_punctuality_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return reports.driver_punctuality_ranking(star_from_folder(spark, folder), n=20, min_known=100)


def stop_volume_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    return reports.stop_volume_by_hour(star_from_folder(spark, folder))


def wheelchair_service_share(spark: SparkSession, folder: str) -> DataFrame:
    return reports.wheelchair_service_share(star_from_folder(spark, folder))


def route_direction_balance(spark: SparkSession, folder: str) -> DataFrame:
    return reports.route_direction_balance(star_from_folder(spark, folder))


def approx_delay_quantiles_by_route(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_delay_quantiles_by_route(star_from_folder(spark, folder))


def approx_distinct_trips_per_stop(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_distinct_trips_per_stop(star_from_folder(spark, folder))


def approx_top_delay_stops(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_top_delay_stops(star_from_folder(spark, folder), min_share=0.05)


def missed_connections(spark: SparkSession, folder: str) -> DataFrame:
    """Transfers between lines within ten minutes and 300 metres, and the share that delays broke."""
    star = star_from_folder(spark, folder)
    trips = star.sources.trips.selectExpr("trip_id AS id_trip", "direction_id")
    columns = ["id_trip", "id_date", "stop_sequence", "id_route", "id_stop", "direction_id", "scheduled_seconds", "actual_seconds"]
    visits = star.core_facts.where("delay_minutes IS NOT NULL").join(trips, "id_trip").select(*columns)
    return connections.missed_connections(kept(visits, "visits"), connections.near_stops(star.stops))


def line_disruptions(spark: SparkSession, folder: str) -> DataFrame:
    """Spells in which a line kept running over ten minutes late."""
    return disruptions.line_disruptions(kept(disruptions.late_calls(star_from_folder(spark, folder).core_facts), "late-calls"))


def timetable_proposal(spark: SparkSession, folder: str) -> DataFrame:
    """Arrival times that observed runs suggest, and punctuality under both timetables."""
    return timetable.timetable_proposal(star_from_folder(spark, folder).core_facts)
