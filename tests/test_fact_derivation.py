"""Facts worked out by hand from a few made-up calls, and what reports and audits make of them."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace
from decimal import Decimal

import pytest

from starmart.plans import report_jobs, reports
from starmart.plans.audits import fact_drift, match_tram_snapshots, stop_time_profile
from starmart.plans.loads import keyed_facts
from starmart.plans.star import TransitStar, build_star
from starmart.sources.transit import SCHEMAS, SNAPSHOT_T1, SNAPSHOT_T2, read_transit_sources

DAY, LATER = dt.date(2024, 3, 1), dt.date(2024, 8, 1)
NOON, EVENING = dt.datetime(2024, 3, 1, 12), dt.datetime(2024, 3, 1, 20)

# Trip 1 runs on both days, trip 2 past midnight; trip 9 and stop 99 are unknown.
CALLS = [
    (1, DAY, 1, 10, "8:00:00", "8:01:00", 0, 0, NOON),
    (1, DAY, 1, 10, "8:00:00", "8:01:00", 0, 0, NOON),
    (1, DAY, 2, 99, "8:04:00", "8:06:00", 0, 0, NOON),
    (1, DAY, 3, 11, "8:10:00", "8:09:59", 0, 0, NOON),
    (1, DAY, 4, 12, "8:15:00", "8:15:00", 0, 0, NOON),
    (1, DAY, 4, 12, "8:15:00", "8:20:20", 1, 0, EVENING),
    (1, LATER, 1, 10, "8:00:00", None, 0, 0, NOON),
    (2, DAY, 1, 10, "23:58:00", "24:00:30", None, None, NOON),
    (2, DAY, 2, 11, "25:03:00", "25:03:00", 0, 0, NOON),
    (9, DAY, 1, 10, "9:00:00", None, 0, 0, NOON),
    (1, dt.date(2026, 1, 1), 1, 10, "8:00:00", None, 0, 0, NOON),
    (2, LATER, 1, 10, "8:75:00", None, 0, 0, NOON),
]
TRIPS = [(1, 5, "A", None, 0, 1, 70, "p1", "8:00:00"), (2, 5, "B", None, 1, 0, 71, "p2", "23:58:00")]
# Trip 1's fourth call has two incidents; the smaller number with a known code counts.
INCIDENTS = [
    (3, 1, DAY, 4, 8, 2.0, 9, False, NOON), (2, 1, DAY, 4, 7, 4.5, 30, True, NOON), (1, 1, DAY, 4, 66, 1.0, 1, True, NOON),
]
DRIVERS = [("p1", 1, dt.date(2023, 1, 1), dt.date(2024, 7, 1)), ("p1", 2, dt.date(2024, 7, 1), None)]


@pytest.fixture(scope="module")
def sources(spark):
    def table(rows, name):
        return spark.createDataFrame(rows, SCHEMAS[name])

    return {
        "stop_times": table(CALLS, "gtfs_stop_times"),
        "trips": table(TRIPS, "gtfs_trips"),
        "routes": table([(5, "5", "Line five", 0, None)], "gtfs_routes"),
        "stops": table([(i, None, f"Stop {i}", 0.0, 0.0, "Old Town") for i in (10, 11, 12)], "gtfs_stops"),
    }


def test_feed_profile(sources):
    got = {r.year: tuple(r)[1:] for r in stop_time_profile(sources["stop_times"]).collect()}
    assert got == {2024: (11, 10, 9, 3, 1, 3), 2026: (1, 1, 1, 1, 0, 1)}


def test_waits_between_trams(spark):
    # One stop on two days: planned every 10 minutes, run after 5 and 15; a day of its own gap of 20.
    visits = [(DAY, 0, 0), (DAY, 600, 300), (DAY, 1200, 1200), (LATER, 0, 60), (LATER, 1200, 1260), (LATER, 9000, None)]
    rows = [(1, 5, 10, day, s, a, None if a is None else (a - s) / 60) for day, s, a in visits]
    facts = spark.createDataFrame(
        [*rows, (1, 5, 11, DAY, 0, 0, 0.0), (1, 5, 12, DAY, 0, 0, 0.0), (1, 5, 12, DAY, 0, 60, 1.0)],
        "id_trip long, id_route long, id_stop long, service_date date, scheduled_seconds int, actual_seconds int, delay_minutes double",
    )
    trips = spark.createDataFrame([(1, 0)], "id_trip long, direction_id int")
    got = {r.id_stop: tuple(r)[3:] for r in reports.headway_regularity(TransitStar(facts=facts, trips=trips)).collect()}
    planned, actual = (100 + 100 + 400) / 80, (25 + 225 + 400) / 80
    assert got == {10: (3, planned, actual, pytest.approx(actual / planned)), 12: (1, None, 0.5, None)}


def test_tram_snapshots(spark):
    # Tram 1 changes its model, tram 2 stays as it is, 3 leaves the file and 4 is new.
    early = [("1", "A"), ("2", "A"), ("3", "A")]
    late = [("1", "B"), (" 2\r", "A"), ("4", "A")]
    rows = [(day, i, m, "2010-05-01", "") for day, lines in ((SNAPSHOT_T1, early), (SNAPSHOT_T2, late)) for i, m in lines]
    got = {tuple(r) for r in match_tram_snapshots(spark.createDataFrame(rows, SCHEMAS["tram_csv"])).collect()}
    assert got == {(1, "matched", True), (2, "matched", False), (3, "target_only", None), (4, "source_only", None)}


def test_predictions_beat_the_mean_and_ignore_what_happens_later(spark, odd_dir):
    first_day = dt.date(2025, 1, 1)
    rows = report_jobs.predict_call_delay(spark, odd_dir).collect()
    facts = build_star(spark, read_transit_sources(spark, odd_dir)).core_facts
    mean = float(facts.where("id_date < 20250101").selectExpr("avg(delay_minutes)").first()[0])
    known = [(float(r.delay_minutes), r.predicted_minutes) for r in rows if r.delay_minutes is not None]
    error, plain = sum(abs(d - p) for d, p in known), sum(abs(d - mean) for d, _ in known)
    assert len(rows) == facts.where("id_date >= 20250101").count() and error <= 0.8 * plain
    src = read_transit_sources(spark, odd_dir)
    late = src.stop_times.selectExpr(
        "* EXCEPT (actual_arrival_time)", "IF(service_date >= DATE'2025-01-01', '23:00:00', actual_arrival_time) AS actual_arrival_time"
    )
    star = build_star(spark, replace(src, stop_times=late))
    again = reports.predict_call_delay(star, src.weather, first_day).collect()
    key = lambda r: (r.id_trip, r.id_date, r.stop_sequence)
    assert {key(r): r.predicted_minutes for r in again} == {key(r): r.predicted_minutes for r in rows}
