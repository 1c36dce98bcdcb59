"""Stable surrogate keys.

``monotonically_increasing_id`` depends on partitioning and a global
``row_number`` runs in a single task. ``assign_keys`` instead hashes the rows'
ordering key into buckets, numbers the rows within each bucket, and adds each
bucket's offset, the running total of the bucket sizes before it. The bucket
table has one row per bucket, so its broadcast is bounded by the bucket count,
not by the data. The result is gap-free, unique and repeatable: the same rows
always receive the same keys, so a recomputed task after an executor loss
yields identical values.

Rows that are already stored need not be dealt into buckets: ``keys_by_place``
numbers them file by file, in the order in which they lie there.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.sqltext import run_sql


def default_buckets(df: DataFrame) -> int:
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(n, 8)


def assign_keys(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    after: int = 0,
    buckets: int | None = None,
    key_type: str = "bigint",
) -> DataFrame:
    """Add ``key`` = ``after + 1 .. after + count`` to the rows of ``df``.

    ``order_by`` must identify rows uniquely; it decides which row gets which
    value within a bucket.
    """
    b = buckets or default_buckets(df)
    cols = ", ".join(order_by)
    spark = df.sparkSession
    numbered = run_sql(
        spark,
        f"""
        SELECT *, row_number() OVER (PARTITION BY _key_bucket ORDER BY {cols}) AS _key_rank
        FROM (SELECT *, pmod(xxhash64({cols}), {b}) AS _key_bucket FROM {{df}})
        """,
        df=df,
    )
    offsets = run_sql(
        spark,
        """
        SELECT _key_bucket,
               coalesce(sum(_key_size) OVER (ORDER BY _key_bucket
                                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS _key_offset
        FROM (SELECT _key_bucket, max(_key_rank) AS _key_size FROM {numbered} GROUP BY _key_bucket)
        """,
        numbered=numbered,
    )
    keep = ", ".join(f"n.{c}" for c in df.columns)
    return run_sql(
        spark,
        f"""
        SELECT /*+ BROADCAST(o) */ {keep}, CAST({int(after)} + o._key_offset + n._key_rank AS {key_type}) AS {key}
        FROM {{numbered}} n JOIN {{offsets}} o ON n._key_bucket = o._key_bucket
        """,
        numbered=numbered,
        offsets=offsets,
    )


# Where a stored row lies: its file, and how many rows of the file come before it.
PLACE = ["_stored_in", "_rows_before"]


def with_places(stored: DataFrame) -> DataFrame:
    """Rows read straight from Parquet files, with their place."""
    return stored.select("*", F.col("_metadata.file_path").alias(PLACE[0]), F.col("_metadata.row_index").alias(PLACE[1]))


def keys_by_place(df: DataFrame, key: str, after: int = 0) -> DataFrame:
    """Add ``key`` = ``after + 1 .. after + count`` to rows of ``with_places``, without moving them.

    ``df`` must hold every row of the files it reads. The offsets have one row
    per file, so their broadcast is bounded by the number of files.
    """
    offsets = run_sql(
        df.sparkSession,
        """
        SELECT _stored_in, coalesce(sum(n) OVER (ORDER BY _stored_in ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS _offset
        FROM (SELECT _stored_in, count(*) AS n FROM {df} GROUP BY _stored_in)
        """,
        df=df,
    )
    numbered = df.join(F.broadcast(offsets), PLACE[0])
    value = F.lit(after) + F.col("_offset") + F.col(PLACE[1]) + 1
    return numbered.select(*[c for c in df.columns if c not in PLACE], value.cast("bigint").alias(key))


def max_key(df: DataFrame, key: str) -> int:
    """Largest key already used, 0 for an empty table (one scalar to the driver)."""
    top = df.agg(F.max(key)).first()[0]
    return int(top or 0)
