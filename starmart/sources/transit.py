"""The tram operator's raw sources.

Schedule tables (routes, stops, trips, realized stop times), the incident log,
the staged trams, malfunctions and drivers files (all text, one row per line,
tagged with the file's snapshot date) and the weather and holiday lookups.
``read_transit_sources`` loads them from a folder of Parquet extracts, one
``<name>.parquet`` per table; scans are lazy, so only the columns and rows a
job uses are read.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLES = (
    "gtfs_routes",
    "gtfs_stops",
    "gtfs_trips",
    "gtfs_stop_times",
    "incident_log",
    "tram_csv",
    "malfunction_csv",
    "driver_csv",
    "daily_weather",
    "public_holidays",
)

# Declared schemas of the raw sources; reading with them skips schema inference.
SCHEMAS: dict[str, str] = {
    "gtfs_routes": "route_id bigint, route_short_name string, route_long_name string, route_type smallint, "
    "route_color string",
    "gtfs_stops": "stop_id bigint, stop_code string, stop_name string, stop_lat double, stop_lon double, "
    "district string",
    "gtfs_trips": "trip_id bigint, route_id bigint, trip_headsign string, trip_short_name string, "
    "direction_id smallint, wheelchair_accessible smallint, tram_id bigint, driver_pesel string, "
    "departure_time string",
    "gtfs_stop_times": "trip_id bigint, service_date date, stop_sequence smallint, stop_id bigint, "
    "arrival_time string, actual_arrival_time string, pickup_type smallint, drop_off_type smallint, "
    "recorded_at timestamp",
    "incident_log": "incident_id bigint, trip_id bigint, service_date date, stop_sequence smallint, "
    "malfunction_id int, delay_caused_minutes double, repair_duration_minutes int, "
    "is_on_site_repair boolean, reported_at timestamp",
    "tram_csv": "snapshot_date date, tram_id string, model string, production_date string, "
    "last_service_date string",
    "malfunction_csv": "snapshot_date date, malfunction_id string, type string, description string",
    "driver_csv": "snapshot_date date, driver_pesel string, driver_name string, driver_surname string, "
    "experience_category string",
    "daily_weather": "full_date date, district string, weather_condition string, temperature_c double, "
    "precipitation_mm double",
    "public_holidays": "full_date date, holiday_name string",
    "driver_history": "version_id bigint, driver_pesel string, driver_name string, driver_surname string, "
    "experience_category string, row_effective_date date, row_expiration_date date, is_current boolean",
}


# The service period the warehouse covers and the two staged-file snapshots.
SERVICE_START = _dt.date(2023, 1, 1)
SERVICE_END = _dt.date(2025, 12, 31)
SNAPSHOT_T1 = _dt.date(2023, 1, 1)
SNAPSHOT_T2 = _dt.date(2024, 7, 1)


@dataclass(frozen=True)
class TransitSources:
    routes: DataFrame
    stops: DataFrame
    trips: DataFrame
    stop_times: DataFrame
    incidents: DataFrame
    tram_file: DataFrame
    malfunction_file: DataFrame
    driver_file: DataFrame
    weather: DataFrame
    holidays: DataFrame

    def as_of_snapshot(self, snapshot: _dt.date, recorded_before: _dt.date | None) -> "TransitSources":
        """The sources as a load at ``snapshot`` sees them.

        Staged files keep only lines of snapshot ``snapshot``; stop-time and
        incident records keep those that reached the source before
        ``recorded_before`` (all when None).
        """
        st = self.stop_times
        inc = self.incidents
        if recorded_before is not None:
            st = st.where(F.col("recorded_at") < F.lit(recorded_before))
            inc = inc.where(F.col("reported_at") < F.lit(recorded_before))
        return replace(
            self,
            stop_times=st,
            incidents=inc,
            tram_file=self.tram_file.where(F.col("snapshot_date") == F.lit(snapshot)),
            malfunction_file=self.malfunction_file.where(F.col("snapshot_date") == F.lit(snapshot)),
            driver_file=self.driver_file.where(F.col("snapshot_date") == F.lit(snapshot)),
        )

    def recorded_before(self, cutoff: _dt.date) -> "TransitSources":
        """Only stop-time and incident records that arrived before ``cutoff``."""
        return replace(
            self,
            stop_times=self.stop_times.where(F.col("recorded_at") < F.lit(cutoff)),
            incidents=self.incidents.where(F.col("reported_at") < F.lit(cutoff)),
        )


def read_transit_sources(spark: SparkSession, folder: str) -> TransitSources:
    base = folder.rstrip("/")

    def rd(name: str) -> DataFrame:
        return spark.read.schema(SCHEMAS[name]).parquet(f"{base}/{name}.parquet")

    return TransitSources(
        routes=rd("gtfs_routes"),
        stops=rd("gtfs_stops"),
        trips=rd("gtfs_trips"),
        stop_times=rd("gtfs_stop_times"),
        incidents=rd("incident_log"),
        tram_file=rd("tram_csv"),
        malfunction_file=rd("malfunction_csv"),
        driver_file=rd("driver_csv"),
        weather=rd("daily_weather"),
        holidays=rd("public_holidays"),
    )


def read_driver_history(spark: SparkSession, folder: str) -> DataFrame:
    """Driver versions that an earlier system stored."""
    return spark.read.schema(SCHEMAS["driver_history"]).parquet(f"{folder.rstrip('/')}/driver_history.parquet")
