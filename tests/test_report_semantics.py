"""Report semantics on a small fact table built here: empty members, NULL sums, KPIs, shares."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from starmart.operators.calendars import build_date_dim
from starmart.plans import reports
from starmart.plans.star import TransitStar

START, END = dt.date(2023, 1, 1), dt.date(2025, 12, 31)
# (full_date, delay_minutes, id_malfunction, repair_duration_minutes, is_on_site_repair)
FACTS = [
    ("2024-04-10", "100.00", -1, None, None),
    ("2024-05-02", "60.00", 1, 30, True),
    ("2024-05-20", "38.00", -1, None, None),
    ("2024-06-03", "97.00", 2, 90, False),
    ("2024-06-04", None, -1, None, None),
    ("2024-12-31", "100.00", -1, None, None),
    ("2025-01-01", "3.00", -1, None, None),
    ("2025-01-15", "-1.00", -1, None, None),
    ("2025-02-01", "3.00", 1, 15, True),
    ("2025-05-05", None, -1, None, None),
]


@pytest.fixture(scope="module")
def star(spark):
    rows = []
    for i, (day, delay, malf, repair, on_site) in enumerate(FACTS):
        d = dt.date.fromisoformat(day)
        rows.append((i + 1, d.year * 10000 + d.month * 100 + d.day, malf, 1, 10, -1, -1, 800,
                     Decimal(delay) if delay else None, 1, None, None, repair, on_site, None, None, d, None))
    facts = spark.createDataFrame(
        rows,
        "id_trip bigint, id_date int, id_malfunction int, id_route bigint, id_stop bigint, id_driver int, "
        "id_tram bigint, id_time int, delay_minutes decimal(10,2), stop_sequence smallint, "
        "planned_travel_time_minutes decimal(10,2), delay_caused_minutes decimal(10,2), "
        "repair_duration_minutes int, is_on_site_repair boolean, pickup_type smallint, drop_off_type smallint, "
        "service_date date, actual_seconds int",
    )
    empty = spark.createDataFrame([], "x int")
    return TransitStar(facts, build_date_dim(spark, START, END), empty, empty, empty, empty, empty, empty, START, END)


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_top_months(star):
    got = sorted(_rows(reports.top_delay_months(star)), key=lambda r: r[3])
    assert [(y, m, v) for y, m, v, _ in got] == [
        (2024, 4, 100.0), (2024, 12, 100.0), (2024, 5, 98.0), (2024, 6, 97.0), (2025, 2, 3.0)
    ]


def test_average_counts_null_delays(star):
    got = {(r.year, r.month): r.avg_delay for r in reports.average_delay_by_month(star, 2024).collect()}
    assert len(got) == 12
    assert (got[(2024, 4)], got[(2024, 5)], got[(2024, 6)], got[(2024, 12)]) == (100.0, 49.0, 48.5, 100.0)
    assert got[(2024, 1)] is None


def test_operations_and_year_breakdown(star):
    ops = {r.month: r.operation_count for r in reports.operations_by_month(star, 2025).collect()}
    assert (ops[1], ops[2], ops[5], ops[3]) == (2, 1, 1, None)
    year = {r.month: r.delay_minutes for r in reports.year_breakdown(star, 2).collect()}
    assert (len(year), year[1], year[2], year[5], year[3]) == (12, 2.0, 3.0, 0.0, None)
    assert reports.year_breakdown(star, 3).count() == 0


def test_positions(star):
    assert sorted(_rows(reports.month_and_previous(star, 4))) == [(3, 2023, 4, None), (4, 2023, 5, None)]
    assert sorted(_rows(reports.month_and_previous(star, 24))) == [(23, 2024, 12, 100.0), (24, 2025, 1, 2.0)]
    assert _rows(reports.month_and_previous(star, 0)) == [(0, 2023, 1, None)]
    assert reports.month_and_previous(star, 36).count() == 0


def test_quietest_years_and_shares(star):
    assert sorted(_rows(reports.quietest_years(star)), key=lambda r: r[2]) == [
        (2023, None, 1), (2025, 4, 2), (2024, 6, 3)
    ]
    shares = {r.year: (r.delay_minutes, r.share_text) for r in reports.delay_share_by_year(star).collect()}
    assert shares == {2023: (None, None), 2024: (395.0, "98.75%"), 2025: (5.0, "1.25%")}


def test_kpi_status(star):
    status = {(r.year, r.month): r.kpi_status for r in reports.delay_kpi_by_month(star).collect()}
    assert len(status) == 36
    assert (status[(2024, 5)], status[(2024, 6)], status[(2025, 1)], status[(2025, 2)]) == (1, 0, 1, -1)
    assert {k for k, v in status.items() if v is not None} == {(2024, 5), (2024, 6), (2025, 1), (2025, 2)}


def test_threshold_and_non_empty(star):
    assert sorted(_rows(reports.months_over_threshold(star, 98))) == [(2024, 4, 100.0), (2024, 12, 100.0)]
    assert reports.delay_and_volume(star).count() == 7


def test_rollup_children_sum_to_parent(star):
    rows = reports.calendar_rollup(star).collect()
    total = [r for r in rows if r.level == "all"][0]
    years = [r for r in rows if r.level == "year"]
    assert sum(r.operation_count for r in years) == total.operation_count == 10
    assert sum(r.delay_minutes for r in years) == total.delay_minutes == 400.0


def test_repeat_malfunctions_count_same_day_and_gap_boundaries(spark):
    # One tram: two malfunctions on one day, then 30 days later (a repeat), then 31 days later (not one).
    days = [dt.date(2024, 3, 1), dt.date(2024, 3, 1), dt.date(2024, 3, 31), dt.date(2024, 5, 1)]
    rows = [
        (i + 1, d.year * 10000 + d.month * 100 + d.day, 1, 1, 10, -1, 7, 800, None, i + 1,
         None, None, None, None, None, None, d, None)
        for i, d in enumerate(days)
    ]
    facts = spark.createDataFrame(
        rows,
        "id_trip bigint, id_date int, id_malfunction int, id_route bigint, id_stop bigint, id_driver int, "
        "id_tram bigint, id_time int, delay_minutes decimal(10,2), stop_sequence smallint, "
        "planned_travel_time_minutes decimal(10,2), delay_caused_minutes decimal(10,2), "
        "repair_duration_minutes int, is_on_site_repair boolean, pickup_type smallint, drop_off_type smallint, "
        "service_date date, actual_seconds int",
    )
    star = TransitStar(facts=facts, start=START, end=END)
    got = [tuple(r) for r in reports.repeat_malfunction_trams(star).collect()]
    assert got == [(7, 4, 2, dt.date(2024, 3, 1), dt.date(2024, 5, 1))]
