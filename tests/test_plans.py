"""Physical plans: no Python evaluation, hash aggregation of the feed, pruned scans."""

from __future__ import annotations

import datetime as dt

import pytest

from starmart.plans import reports
from starmart.plans.loads import resolve_driver_version
from starmart.plans.star import star_from_folder


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def star(spark, small_dir):
    return star_from_folder(spark, small_dir)


def test_no_python_in_fact_and_report_plans(star):
    for df in [star.facts, reports.delay_kpi_by_month(star), reports.segment_travel_time(star)]:
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_run_window_is_bounded_by_trip_run(star):
    plan = _plan(star.facts)
    windows = [line for line in plan.splitlines() if "lag(_sched" in line]
    assert windows
    assert all("windowspecdefinition(trip_id" in line and "service_date" in line for line in windows)


def test_report_scan_reads_only_needed_columns(spark, star):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    plan = _plan(reports.top_delay_months(star))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "gtfs_stop_times" in line]
    assert scans
    for line in scans:
        schema = line.split("ReadSchema: ")[1]
        assert "actual_arrival_time" in schema
        assert "pickup_type" not in schema and "drop_off_type" not in schema


def test_a_run_with_an_unknown_driver_names_none(spark):
    """Keys are made up."""
    day = dt.date(2024, 5, 1)
    runs = spark.createDataFrame([(1, day), (2, day), (3, day), (1, day)], "trip_id long, service_date date")
    trips = spark.createDataFrame([(1, "known"), (2, "unknown"), (3, None)], "trip_id long, driver_pesel string")
    versions = spark.createDataFrame(
        [("known", None, dt.date(2024, 6, 1), None)],
        "driver_pesel string, experience_category string, row_effective_date date, row_expiration_date date",
    )
    got = sorted(tuple(r) for r in resolve_driver_version(runs, trips, versions).collect())
    assert got == [(1, day, "known", None, dt.date(2024, 6, 1)), (2, day, None, None, None), (3, day, None, None, None)]
