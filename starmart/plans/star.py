"""The tram-operations star: facts and the dimensions reports read.

``build_star`` derives every table from the raw sources lazily; Catalyst
prunes what a report does not use, so a report over delay by month scans only
the stop-time columns it needs plus the dimensions that decide validity.
"""

from __future__ import annotations

import datetime as _dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from starmart.operators.calendars import build_date_dim, build_time_dim, key_month, key_year
from starmart.plans.dimensions import (
    load_drivers_history,
    load_malfunctions,
    load_routes,
    load_stops,
    load_trams,
    load_trips,
)
from starmart.plans.facts import build_facts
from starmart.sources.transit import SERVICE_END, SERVICE_START, TransitSources, read_transit_sources


class TransitStar:
    """Facts and dimensions of the tram star.

    Tables passed in are used as they are; any other table is derived from
    ``sources`` the first time a report asks for it, so building a star costs
    nothing for the tables a report does not touch.
    """

    def __init__(
        self,
        facts: DataFrame | None = None,
        dates: DataFrame | None = None,
        routes: DataFrame | None = None,
        stops: DataFrame | None = None,
        trips: DataFrame | None = None,
        trams: DataFrame | None = None,
        malfunctions: DataFrame | None = None,
        drivers: DataFrame | None = None,
        start: _dt.date = SERVICE_START,
        end: _dt.date = SERVICE_END,
        sources: TransitSources | None = None,
    ):
        self.start, self.end, self.sources = start, end, sources
        given = {
            "facts": facts, "dates": dates, "routes": routes, "stops": stops, "trips": trips,
            "trams": trams, "malfunctions": malfunctions, "drivers": drivers,
        }
        for name, df in given.items():
            if df is not None:
                self.__dict__[name] = df
        if facts is not None:
            self.__dict__["core_facts"] = facts

    @cached_property
    def trams(self) -> DataFrame:
        return load_trams(self.sources.tram_file).rows

    @cached_property
    def malfunctions(self) -> DataFrame:
        return load_malfunctions(self.sources.malfunction_file).rows

    @cached_property
    def drivers(self) -> DataFrame:
        return load_drivers_history(self.sources.driver_file).rows

    @cached_property
    def routes(self) -> DataFrame:
        return load_routes(self.sources.routes).rows

    @cached_property
    def stops(self) -> DataFrame:
        return load_stops(self.sources.stops).rows

    @cached_property
    def trips(self) -> DataFrame:
        return load_trips(self.sources.trips).rows

    @cached_property
    def dates(self) -> DataFrame:
        return build_date_dim(self.spark, self.start, self.end, self.sources.holidays)

    @cached_property
    def _built(self):
        src = self.sources
        return build_facts(
            src.stop_times, src.trips, src.routes, src.stops, src.incidents,
            self.trams, self.malfunctions, self.drivers, self.start, self.end,
        )

    @cached_property
    def facts(self) -> DataFrame:
        """All fact columns, tram and driver keys included."""
        return self._built.facts

    @cached_property
    def core_facts(self) -> DataFrame:
        """Facts without the tram and driver keys, for reports that read neither."""
        return self._built.core

    @property
    def spark(self) -> SparkSession:
        if self.sources is not None:
            return self.sources.stop_times.sparkSession
        return self.facts.sparkSession

    def facts_by_month(self) -> DataFrame:
        """Core facts with ``year`` and ``month`` taken from ``id_date``."""
        return self.core_facts.withColumn("year", key_year("id_date")).withColumn("month", key_month("id_date"))


def build_star(
    spark: SparkSession,
    src: TransitSources,
    start: _dt.date = SERVICE_START,
    end: _dt.date = SERVICE_END,
) -> TransitStar:
    """The star derived lazily from the raw sources."""
    return TransitStar(start=start, end=end, sources=src)


def star_from_folder(spark: SparkSession, folder: str) -> TransitStar:
    return build_star(spark, read_transit_sources(spark, folder))


def transit_model(star: TransitStar) -> "Star":
    """The tram star as a generic model: dimensions, hierarchies and measures."""
    from pyspark.sql import functions as F

    from starmart.operators.model import Dimension, Hierarchy, Measure, Star

    def total(c: str):
        return lambda: F.sum(F.coalesce(F.col(c), F.lit(0))).cast("double")

    return Star(
        facts=star.facts,
        dimensions={
            "date": Dimension("date", star.dates, "id_date", "id_date",
                              ("full_date", "day_of_month", "month", "month_name", "year", "day_of_week",
                               "day_of_week_name", "is_working_day", "holiday_name")),
            "time": Dimension("time", build_time_dim(star.spark), "id_time", "id_time",
                              ("full_time", "hour", "minute", "time_of_day_category")),
            "route": Dimension("route", star.routes, "id_route", "id_route",
                               ("route_short_name", "route_long_name", "route_color")),
            "stop": Dimension("stop", star.stops, "id_stop", "id_stop",
                              ("stop_name", "stop_lat", "stop_lon", "stop_code", "district")),
            "trip": Dimension("trip", star.trips, "id_trip", "id_trip",
                              ("trip_headsign", "trip_short_name", "direction_id", "wheelchair_accessible")),
            "tram": Dimension("tram", star.trams.withColumn("id_tram", F.col("id_tram").cast("bigint")), "id_tram",
                              "id_tram", ("model", "production_year", "last_service_date")),
            "malfunction": Dimension("malfunction", star.malfunctions, "id_malfunction", "id_malfunction",
                                     ("malfunction_type", "malfunction_description", "on_site_repair_possible")),
            "driver": Dimension("driver", star.drivers, "id_driver", "id_driver",
                                ("driver_pesel", "driver_name", "driver_surname", "experience_category")),
        },
        hierarchies={
            "calendar": Hierarchy("calendar", "date", ("year", "month", "day_of_month")),
            "clock": Hierarchy("clock", "time", ("time_of_day_category", "hour", "minute")),
        },
        measures={
            "delay_minutes": Measure("delay_minutes", total("delay_minutes")),
            "planned_travel_time_minutes": Measure("planned_travel_time_minutes", total("planned_travel_time_minutes")),
            "delay_caused_minutes": Measure("delay_caused_minutes", total("delay_caused_minutes")),
            "repair_duration_minutes": Measure(
                "repair_duration_minutes",
                lambda: F.sum(F.coalesce(F.col("repair_duration_minutes").cast("bigint"), F.lit(0))),
            ),
            "operation_count": Measure("operation_count", lambda: F.count(F.lit(1))),
            "malfunction_count": Measure("malfunction_count", lambda: F.count_if(F.col("id_malfunction") != -1)),
        },
    )
