"""Streams fed with the feed split into shuffled files, with a restart between runs."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starmart.plans import load_jobs
from starmart.sources.transit import read_transit_sources
from starmart.sources.warehouse import Warehouse
from starmart.streaming.arrivals import ArrivalStore, Lookups
from starmart.streaming.incidents import IncidentCounts


def _split(source: str, folder, parts: int, seed: int) -> list:
    """The rows of ``source`` in a shuffled order, cut into ``parts`` Arrow tables of its own schema."""
    import numpy as np

    table = pq.read_table(source)
    order = np.random.default_rng(seed).permutation(table.num_rows)
    shuffled = table.take(order)
    size = -(-table.num_rows // parts)
    folder.mkdir(parents=True, exist_ok=True)
    return [shuffled.slice(i * size, size) for i in range(parts)]


def _write(chunks, folder, names):
    for i in names:
        pq.write_table(chunks[i], str(folder / f"part-{i:03d}.parquet"))


FACT_COLUMNS = ["id_trip", "id_date", "stop_sequence", "id_stop", "id_time", "delay_minutes",
                "planned_travel_time_minutes", "id_malfunction"]


def test_arrivals_in_any_order_with_restart(spark, small_dir, tmp_path):
    feed = tmp_path / "feed"
    chunks = _split(f"{small_dir}/gtfs_stop_times.parquet", feed, parts=4, seed=7)
    src = read_transit_sources(spark, small_dir)
    root = str(tmp_path / "store")
    store = ArrivalStore(spark, root, Lookups.from_sources(src), keep_summary=True, compact_every=3)
    checkpoint = f"{root}/_checkpoint"

    _write(chunks, feed, [0, 1])
    store.start(str(feed), checkpoint, max_files_per_trigger=1).awaitTermination()
    # A stop here; the rest of the feed arrives later and the stream resumes from its checkpoint.
    _write(chunks, feed, [2, 3])
    store.start(str(feed), checkpoint, max_files_per_trigger=1).awaitTermination()

    # The third batch merged the segments of the first three; the fourth added one.
    assert len(store.wh._entries("run_facts")) == len(store.wh._entries("call_log")) == 2
    got = store.current_facts().select(*FACT_COLUMNS).collect()
    want = load_jobs.load_fact(spark, small_dir).select(*FACT_COLUMNS).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, want))

    # Every batch changed runs of earlier ones, so the sums hold additions and subtractions.
    batch = load_jobs.refresh_delay_summary(spark, small_dir)
    assert sorted(map(tuple, store.current_summary().select(*batch.columns).collect())) == sorted(map(tuple, batch.collect()))


def test_folders_merge_level_by_level(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    for i in range(9):
        wh.write_table(spark.range(i, i + 1), "t", append=True, batch_id=i)
        due = wh.due_to_merge("t", 3)
        if due[0]:
            wh.commit(wh.stage(wh.read_table("t", newest=due[0]), "t", merged=due))
        assert sorted(r[0] for r in wh.read_table("t").collect()) == list(range(i + 1))
        assert len(wh._entries("t")) == [1, 2, 1, 2, 3, 2, 3, 4, 1][i]


def test_replayed_batch_changes_nothing(spark, small_dir, tmp_path):
    src = read_transit_sources(spark, small_dir)
    store = ArrivalStore(spark, str(tmp_path / "store"), Lookups.from_sources(src))
    records = src.stop_times
    store.apply_batch(records, 0)
    first = sorted(map(tuple, store.current_facts().collect()))
    store.apply_batch(records, 0)
    assert sorted(map(tuple, store.current_facts().collect())) == first


def test_incident_counts_drop_resent_reports(spark, small_dir, tmp_path):
    feed = tmp_path / "incidents"
    chunks = _split(f"{small_dir}/incident_log.parquet", feed, parts=3, seed=3)
    # Re-send the first file's reports in a later file.
    chunks.append(chunks[0])
    _write(chunks, feed, [0, 1, 2, 3])
    counts = IncidentCounts(spark, str(tmp_path / "counts"), compact_every=2)
    counts.start(str(feed), str(tmp_path / "counts" / "_checkpoint"), max_files_per_trigger=1).awaitTermination()
    got = sorted(map(tuple, counts.current().select("malfunction_id", "service_date", "incidents").collect()))
    inc = read_transit_sources(spark, small_dir).incidents.dropDuplicates(["incident_id"])
    want = sorted(
        map(tuple, inc.groupBy("malfunction_id", "service_date").agg(F.count(F.lit(1)).alias("n")).collect())
    )
    assert got == want
