"""Load jobs write their tables and rejected rows, and return what the tables hold."""

from __future__ import annotations

from starmart.plans import load_jobs
from starmart.sources.warehouse import Warehouse


def test_store_keeps_rows_and_rejects(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "id int, name string")
    rejected = spark.createDataFrame([("x", "bad_key")], "id string, reason string")
    for _ in range(2):  # a rerun leaves the same tables
        assert sorted(map(tuple, load_jobs.store(wh, "some_dim", rows, rejected).collect())) == [(1, "a"), (2, "b")]
        assert [tuple(r) for r in wh.read_table("quarantine").collect()] == [
            ("full", "some_dim", "x", "bad_key", '{"id":"x"}')
        ]
