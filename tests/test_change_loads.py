"""Loads that derive only the trip runs which new records touch."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from starmart.plans import warehouse_load
from starmart.sources.transit import read_transit_sources
from starmart.sources.warehouse import Warehouse

LAST = dt.date(2024, 10, 1)


def rows(wh, table):
    return sorted(map(tuple, wh.read_table(table).collect()), key=str)


@pytest.fixture(scope="module")
def caught_up(spark, small_dir, tmp_path_factory):
    src = read_transit_sources(spark, small_dir).recorded_before(LAST)
    root = str(tmp_path_factory.mktemp("warehouse"))
    warehouse_load.load_warehouse_full(spark, src, root)
    before = rows(Warehouse(spark, root), "trip_operations_fact")
    history = warehouse_load.catch_up(spark, src, root).orderBy("load_month").collect()
    return src, root, before, history


def test_each_month_derives_the_runs_it_touches(spark, caught_up):
    src, root, before, history = caught_up
    assert [r.load_month for r in history] == [dt.date(2024, m, 1) for m in (7, 8, 9)]
    for r in history:
        new = src.stop_times.where(F.trunc("recorded_at", "month") == F.lit(r.load_month))
        assert r.new_records == new.select("trip_id", "service_date", "stop_sequence", "recorded_at").distinct().count()
        assert r.runs_touched == new.select("trip_id", "service_date").distinct().count()
    assert history[-1].fact_rows == len(before) + sum(r.facts_appended for r in history)
    wh = Warehouse(spark, root)
    stored = rows(wh, "trip_operations_fact")
    assert set(before) <= set(stored) and len(stored) == history[-1].fact_rows
    assert len({r[0] for r in stored}) == len(stored)
    facts = wh.read_table("trip_operations_fact")
    assert warehouse_load.summary_by_year(facts).exceptAll(wh.read_table("delay_summary")).count() == 0


def test_all_months_are_derived_and_written_together(caught_up):
    """However many months are loaded, the facts take one pass, with keys that grow from month to month."""
    _, root, before, history = caught_up
    first = max(r[0] for r in before)
    written = [d for d in os.listdir(f"{root}/trip_operations_fact") if os.path.isdir(f"{root}/trip_operations_fact/{d}")]
    assert len(written) == 2, "the full load and the months after it"
    months = Warehouse(SparkSession.active(), root)._entries("trip_operations_fact")[-len(history):]
    for r, (_, path, _) in zip(history, months):
        keys = SparkSession.active().read.parquet(path).agg(F.min("trip_operations_id"), F.max("trip_operations_id")).first()
        assert tuple(keys) == (first + 1, first + r.facts_appended)
        first += r.facts_appended


def test_repeating_or_resuming_changes_nothing(spark, caught_up, monkeypatch, small_dir, tmp_path):
    src, root, _, history = caught_up
    wh = Warehouse(spark, root)
    stored = [rows(wh, t) for t in ("trip_operations_fact", "delay_summary", "quarantine")]
    again = warehouse_load.catch_up(spark, src, root).orderBy("load_month").collect()
    assert again == history
    assert [rows(wh, t) for t in ("trip_operations_fact", "delay_summary", "quarantine")] == stored
    # A series stopped in its second month goes on from there.
    other = str(tmp_path / "stopped")
    warehouse_load.load_warehouse_full(spark, src, other)
    load = warehouse_load._load_month

    def stops(wh, known, dims, month, *rest):
        if month.month == 8:
            raise RuntimeError("stopped")
        load(wh, known, dims, month, *rest)

    monkeypatch.setattr(warehouse_load, "_load_month", stops)
    with pytest.raises(RuntimeError):
        warehouse_load.catch_up(spark, src, other)
    monkeypatch.setattr(warehouse_load, "_load_month", load)
    assert warehouse_load.catch_up(spark, src, other).orderBy("load_month").collect() == history
