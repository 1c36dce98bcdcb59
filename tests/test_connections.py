"""Transfers, disruptions and proposed times on small made-up tables, worked out by hand or in plain Python."""

from __future__ import annotations

import math
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from starmart.plans.disruptions import late_calls, line_disruptions
from starmart.plans.timetable import timetable_proposal

VISITS = "id_trip long, id_date int, stop_sequence short, id_route long, direction_id short, id_stop long, scheduled_seconds int, actual_seconds int"


def metres(a, b):
    (p, x), (q, y) = [tuple(map(math.radians, c)) for c in (a, b)]
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin((y - x) / 2) ** 2
    return 2 * 6_371_000 * math.asin(math.sqrt(h))


def test_disruptions_follow_late_calls_across_midnight(spark):
    def late(minute, route=1, trip=1, delay=11):
        return (route, trip, 20240101, 5, -1 if trip == 1 else 7, Decimal(delay), date(2024, 1, 1), minute * 60)

    rows = [late(1400), late(1430, trip=2), late(1460, delay=30), late(1491), late(1470, delay=10), late(1430, route=2)]
    facts = spark.createDataFrame(
        rows, "id_route long, id_trip long, id_date int, id_stop long, id_malfunction int, delay_minutes decimal(10,2), service_date date, actual_seconds int"
    )

    def at(minute):
        return datetime(2024, 1, 1) + timedelta(minutes=minute)

    got = sorted(tuple(r) for r in line_disruptions(late_calls(facts)).collect())
    assert got == [
        (1, at(1400), at(1460), 3, 2, 1, Decimal(30), 1), (1, at(1491), at(1491), 1, 1, 1, Decimal(11), 0),
        (2, at(1430), at(1430), 1, 1, 1, Decimal(11), 0),
    ]


def test_proposed_times_never_run_backwards(spark):
    rows = [(1, 1, None, None)]
    rows += [(1, 2, Decimal(d), 90_000 + 60 * d) for d in (0, 5, 9, 20)]  # lower median: five minutes late, at 25:05
    rows += [(1, 3, Decimal(0), 90_000), (1, 4, None, None)]
    facts = spark.createDataFrame(rows, "id_trip long, stop_sequence short, delay_minutes decimal(10,2), actual_seconds int")
    assert sorted(tuple(r)[1:] for r in timetable_proposal(facts).collect()) == [
        (1, None, 0, None, None), (2, "25:05:00", 4, 0.25, 0.5), (3, "25:05:00", 1, 1.0, 1.0), (4, "25:05:00", 0, None, None),
    ]
