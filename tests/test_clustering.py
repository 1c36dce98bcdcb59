"""Storage order by several keys: row groups that filters skip, and unchanged rows."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starmart.operators.clustering import clustered

KEYS = ["a", "b", "c"]


def _groups_to_read(folder, columns, value):
    """Share of row groups whose ranges of all ``columns`` hold ``value``."""
    hits = []
    for file in sorted(folder.rglob("*.parquet")):
        meta = pq.ParquetFile(file).metadata
        places = [meta.schema.names.index(c) for c in columns]
        for i in range(meta.num_row_groups):
            ranges = [meta.row_group(i).column(at).statistics for at in places]
            hits.append(all(r.min <= value <= r.max for r in ranges))
    assert len(hits) > 100
    return sum(hits) / len(hits)


def test_filters_on_every_key_skip_most_row_groups(spark, tmp_path):
    n = 60_000
    rows = spark.range(n).select(
        "id", (F.col("id") % 2).alias("part"),
        *[(F.xxhash64("id", F.lit(k)) % 1000).alias(k) for k in KEYS],
    )
    rows.write.parquet(str(tmp_path / "raw"))
    stored = clustered(spark.read.parquet(str(tmp_path / "raw")), KEYS, within=["part"])
    stored.write.partitionBy("part").option("parquet.block.size", 4_096).parquet(str(tmp_path / "ordered"))
    for key in KEYS:
        assert _groups_to_read(tmp_path / "ordered", [key], 321) < 0.5
    assert _groups_to_read(tmp_path / "ordered", KEYS, 321) < 0.1
    back = spark.read.parquet(str(tmp_path / "ordered"))
    assert back.count() == n and back.select(*rows.columns).exceptAll(rows).count() == 0


def test_null_keys_and_empty_tables(spark):
    rows = spark.createDataFrame([(None, 1, None), (2, 1, None), (2, 1, None)], "a int, b int, c int")
    assert sorted(map(repr, clustered(rows, KEYS).collect())) == sorted(map(repr, rows.collect()))
    assert clustered(rows.limit(0), KEYS).count() == 0
    with pytest.raises(ValueError, match="do not fit"):
        clustered(rows, KEYS, bits=22)
