"""Full then incremental warehouse loads: counts, reruns, failures."""

from __future__ import annotations

import os
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from starmart.plans.dimensions import load_drivers_history, load_malfunctions, load_routes, load_stops, load_trams, load_trips
from starmart.plans.warehouse_load import load_warehouse_full, load_warehouse_incremental
from starmart.sources.transit import  read_transit_sources
from starmart.sources.warehouse import Warehouse, shared_dir


def _counts(df):
    return {r.table_name: (r.rows_written, r.rows_quarantined) for r in df.collect()}


def _fact_rows(wh):
    return sorted(tuple(r) for r in wh.read_table("trip_operations_fact").drop("fact_year").collect())


@pytest.fixture(scope="module")
def loaded(spark, small_dir, tmp_path_factory):
    src = read_transit_sources(spark, small_dir)
    root = str(tmp_path_factory.mktemp("warehouse"))
    before = set(os.listdir(shared_dir(spark)))
    full = _counts(load_warehouse_full(spark, src, root))
    assert set(os.listdir(shared_dir(spark))) == before, "the load leaves intermediate tables behind"
    return src, root, full


def test_summary_agrees_with_facts(spark, loaded):
    _, root, _ = loaded
    wh = Warehouse(spark, root)
    facts = wh.read_table("trip_operations_fact")
    summary = wh.read_table("delay_summary")
    assert summary.agg(F.sum("operation_count")).first()[0] == facts.count()
    want = facts.agg(F.sum(F.coalesce("delay_minutes", F.lit(0)))).first()[0]
    assert abs(summary.agg(F.sum("delay_minutes")).first()[0] - float(want)) < 1e-6


def test_incremental_appends_and_reruns_change_nothing(spark, loaded, small_dir):
    src, root, full = loaded
    wh = Warehouse(spark, root)
    before = _fact_rows(wh)
    first = _counts(load_warehouse_incremental(spark, src, root))
    after_first = _fact_rows(wh)
    assert set(before) <= set(after_first)
    assert first["trip_operations_fact"][0] == len(after_first) > len(before)
    ids = sorted(r[0] for r in after_first)
    assert ids == list(range(1, len(ids) + 1))
    second = _counts(load_warehouse_incremental(spark, src, root))
    assert second == first
    assert _fact_rows(wh) == after_first


def test_rerun_of_full_load_is_identical(spark, small_dir, tmp_path):
    src = read_transit_sources(spark, small_dir)
    root = str(tmp_path / "wh")
    first = _counts(load_warehouse_full(spark, src, root))
    rows = _fact_rows(Warehouse(spark, root))
    second = _counts(load_warehouse_full(spark, src, root))
    assert first == second
    assert _fact_rows(Warehouse(spark, root)) == rows


def _everything(wh):
    tables = ["tram_dim", "driver_dim", "trip_dim", "trip_operations_fact", "delay_summary", "quarantine"]
    return {t: sorted(map(repr, wh.read_table(t).drop("trip_operations_id").collect())) for t in tables}


def test_load_stopped_before_its_commit_and_started_again(spark, small_dir, tmp_path, monkeypatch):
    """Nothing of a stopped load is visible, and a restart ends with the tables of an uninterrupted one."""
    src = read_transit_sources(spark, small_dir)
    whole, stopped = Warehouse(spark, str(tmp_path / "whole")), Warehouse(spark, str(tmp_path / "stopped"))
    for wh in (whole, stopped):
        load_warehouse_full(spark, src, wh.root)
    before = _everything(stopped)

    def stop(*_, **__):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(Warehouse, "commit", stop)
        load_warehouse_incremental(spark, src, stopped.root)
    assert _everything(stopped) == before
    for wh in (whole, stopped, stopped):
        load_warehouse_incremental(spark, src, wh.root)
    after = _everything(stopped)
    assert after == _everything(whole)
    assert stopped.read_table("delay_summary").agg(F.sum("operation_count")).first()[0] == len(after["trip_operations_fact"])
