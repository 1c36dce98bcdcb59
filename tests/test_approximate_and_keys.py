"""Queries without an exact statement, checked against brute force or their invariants."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from starmart.plans import load_jobs, report_jobs
from starmart.plans.star import star_from_folder


@pytest.fixture(scope="module")
def facts(spark, odd_dir):
    return star_from_folder(spark, odd_dir).facts


def test_quantiles_within_rank_tolerance(spark, odd_dir, facts):
    got = {r.id_route: r for r in report_jobs.approx_delay_quantiles_by_route(spark, odd_dir).collect()}
    delays = {}
    for r in facts.where(F.col("delay_minutes").isNotNull()).select("id_route", "delay_minutes").collect():
        delays.setdefault(r.id_route, []).append(float(r.delay_minutes))
    assert set(got) == set(delays)
    for route, values in delays.items():
        values.sort()
        n = len(values)
        assert got[route].n == n
        for q, v in [(0.5, got[route].p50), (0.9, got[route].p90), (0.99, got[route].p99)]:
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(rank - target) for rank in ranks) <= 0.01 * n


def test_distinct_trips_within_five_percent(spark, odd_dir, facts):
    got = {r.id_stop: r.distinct_trips for r in report_jobs.approx_distinct_trips_per_stop(spark, odd_dir).collect()}
    exact = {r.id_stop: r.n for r in facts.groupBy("id_stop").agg(F.countDistinct("id_trip").alias("n")).collect()}
    assert set(got) == set(exact)
    for stop, n in exact.items():
        assert abs(got[stop] - n) <= 0.05 * n


def test_heavy_hitter_stops(spark, odd_dir, facts):
    got = {r.id_stop: r.delay_minutes for r in report_jobs.approx_top_delay_stops(spark, odd_dir).collect()}
    sums = {r.id_stop: float(r.d) for r in facts.groupBy("id_stop")
            .agg(F.sum(F.coalesce("delay_minutes", F.lit(0))).alias("d")).collect()}
    total = sum(sums.values())
    for stop, d in sums.items():
        share = d / total
        if share >= 0.05:
            assert stop in got
        if stop in got:
            assert share >= 0.04
            assert abs(got[stop] - d) <= 0.01 * abs(d)


def test_surrogate_keys_are_gap_free_across_loads(spark, small_dir):
    rows = load_jobs.assign_surrogate_keys(spark, small_dir).collect()
    existing = sorted(r.trip_operations_id for r in rows if r.batch == "existing")
    appended = sorted(r.trip_operations_id for r in rows if r.batch == "appended")
    assert existing == list(range(1, len(existing) + 1))
    assert appended == list(range(len(existing) + 1, len(existing) + len(appended) + 1))
    keys = [(r.id_trip, r.id_date, r.stop_sequence) for r in rows]
    assert len(set(keys)) == len(keys)


def test_appended_facts_are_new_calls_only(spark, small_dir):
    appended = load_jobs.append_new_facts(spark, small_dir)
    everything = load_jobs.load_fact(spark, small_dir)
    key = ["id_trip", "id_date", "stop_sequence"]
    assert appended.join(everything.select(*key), key, "left_anti").count() == 0
    ids = [r.trip_operations_id for r in appended.collect()]
    assert len(set(ids)) == len(ids)
