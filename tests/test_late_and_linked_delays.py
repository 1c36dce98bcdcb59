"""Late driver snapshots, knock-on delay and daily sketches against plain Python."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import defaultdict
from decimal import Decimal

import numpy as np
from starmart.operators.merge import scd2_merge
from starmart.plans import load_jobs
from starmart.plans.daily_sketches import daily_sketches, distribution_rollup
from starmart.plans.driver_observations import add_observations, history_of, history_problems, observed_versions
from starmart.plans.knock_on import knock_on_delay

STORED = "version_id long, driver_pesel string, driver_name string, driver_surname string, experience_category string, " \
    "row_effective_date date, row_expiration_date date, is_current boolean"
SEEN = "driver_pesel string, observed_on date, driver_name string, driver_surname string, experience_category string"


def day(n):
    return dt.date(2020, 1, 1) + dt.timedelta(days=n)


def test_snapshots_give_one_history_in_any_order(spark):
    """Drivers and names are made up."""
    stored = spark.createDataFrame(
        [
            (1, "a", "Ann", "A", "Junior", day(0), day(10), False), (2, "a", "Ann", "A", "senior ", day(10), None, True),
            (3, "b", "Bob", "B", None, day(5), None, True),
            (4, "c", "Cy", "C", "mid", day(0), day(4), False), (5, "c", "Cy", "C", "mid", day(6), None, True),
            (6, "d", "Di", "D", "mid", day(0), day(0), False), (7, "d", "Di", "D", "mid", day(0), None, True),
        ], STORED)
    problems = history_problems(stored)
    assert {(r.driver_pesel, r.problem) for r in problems.collect()} >= {("c", "gap"), ("d", "same_start")}
    assert {r.driver_pesel for r in problems.collect()} == {"c", "d"}
    snapshots = [
        [("a", day(3), "Anna", "A", "mid"), ("b", day(3), "Bob", "B", "junior")],
        [("a", day(10), "Anne", "A", "expert"), ("c", day(20), "Cy", "C", "mid")],
        [("a", day(7), "Anna", "X", "junior"), ("e", day(1), "Eve", "E", None)],
    ]
    frames = [spark.createDataFrame(s, SEEN) for s in snapshots]
    columns = ["driver_pesel", "driver_name", "driver_surname", "experience_category", "row_effective_date", "row_expiration_date", "is_current"]
    results = []
    for order in itertools.permutations(range(3)):
        seen = observed_versions(stored, problems)
        for i in (*order, order[0]):
            seen = add_observations(seen, frames[i])
        results.append(sorted(map(tuple, history_of(seen).select(*columns).collect()), key=str))
    assert all(r == results[0] for r in results)
    assert [r for r in results[0] if r[0] == "a"] == [
        ("a", "Ann", "A", "junior", day(0), day(3), False), ("a", "Anna", "A", "mid", day(3), day(7), False),
        ("a", "Anna", "X", "junior", day(7), day(10), False), ("a", "Anne", "A", "expert", day(10), None, True),
    ]
    assert [r[3:] for r in results[0] if r[0] in "ce"] == [("mid", day(20), None, True), (None, day(1), None, True)]


def test_a_late_snapshot_leaves_newer_values(spark):
    dim = spark.createDataFrame([(1, "a", "new", day(9), None, True)], "id_driver int, k string, v string, row_effective_date date, row_expiration_date date, is_current boolean")
    late = spark.createDataFrame([("a", "old"), ("b", "old")], "k string, v string")
    got = scd2_merge(dim, late, "k", ["v"], [], day(3))
    assert {(r.k, r.v, r.row_effective_date) for r in got.collect()} == {("a", "new", day(9)), ("b", "old", day(3))}


def test_knock_on_delay_follows_the_tram(spark):
    rng = random.Random(2)
    amount = lambda: rng.choice([None, Decimal(rng.randint(-300, 2000)) / 100])
    rows = [
        (rng.choice([-1, 1, 2]), 20240100 + rng.randint(1, 3), trip, seq, amount(), amount() if rng.random() < 0.3 else None, 3600 * trip + 60 * seq)
        for trip in range(12) for seq in range(1, 9)
    ]
    rows = [(t if trip % 3 else -1, d, trip, s, late, caused, at) for (t, d, trip, s, late, caused, at) in rows]
    facts = spark.createDataFrame(rows, "id_tram long, id_date int, id_trip long, stop_sequence short, delay_minutes decimal(10,2), delay_caused_minutes decimal(10,2), scheduled_seconds int")
    chains = defaultdict(list)
    for r in rows:
        chains[r[0], r[1], r[2] if r[0] == -1 else None].append(r)
    want = {}
    for chain in chains.values():
        travelling = Decimal(0)
        for tram, date, trip, seq, delay, caused, _ in sorted(chain, key=lambda r: (r[6], r[2], r[3])):
            arrived, travelling = travelling, travelling + max(caused or 0, 0)
            parts = (None, None, None)
            if delay is not None:
                late = max(delay, Decimal(0))
                travelling = min(travelling, late)
                inherited = min(late, arrived)
                parts = (inherited, travelling - inherited, late - travelling)
            want[trip, date, seq] = (tram, delay, *parts)
    got = {(r.id_trip, r.id_date, r.stop_sequence): (r.id_tram, r.delay_minutes, r.knock_on_minutes, r.malfunction_minutes, r.other_minutes) for r in knock_on_delay(facts).collect()}
    assert got == want


def test_sketches_answer_every_level(spark):
    rng = np.random.default_rng(3)
    n = 40_000
    days = rng.choice([20230105, 20230106, 20230301, 20240101], n)
    trips, delays = rng.integers(0, 5000, n), np.round(rng.normal(2, 4, n), 2)
    facts = spark.createDataFrame(
        [(int(d), int(t), None if i % 9 == 0 else float(x)) for i, (d, t, x) in enumerate(zip(days, trips, delays, strict=True))] + [(20240102, 1, None)],
        "id_date int, id_trip long, delay_minutes double",
    )
    known = np.arange(n) % 9 != 0
    got = distribution_rollup(daily_sketches(facts)).collect()
    assert len(got) == 1 + 2 + 3 + 5
    for r in got:
        here = np.ones(n, bool)
        for part, value in ((days // 10000, r.year), (days // 100 % 100, r.month), (days % 100, r.day_of_month)):
            here &= value is None or part == value
        values = np.sort(delays[here & known])
        assert r.known_delay_count == len(values)
        distinct = len(np.unique(trips[here])) or 1
        assert abs(r.distinct_trips - distinct) <= 0.05 * distinct
        for q, p in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            if not len(values):
                assert p is None
                continue
            low, high = (int(np.clip(x, 1, len(values))) for x in (np.floor((q - 0.02) * len(values)), np.ceil((q + 0.02) * len(values)) + 1))
            assert values[low - 1] <= p <= values[high - 1]


def test_jobs_run_on_both_tables(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        history = load_jobs.late_driver_snapshots(spark, folder)
        assert history.count() == history.select("driver_pesel", "row_effective_date").distinct().count() > 0
        split = load_jobs.knock_on_delay(spark, folder)
        assert split.where("knock_on_minutes < 0 OR malfunction_minutes < 0 OR other_minutes < 0").count() == 0
        assert load_jobs.delay_distribution_rollup(spark, folder).where("level = 'all'").count() == 1
