"""Connected components of a graph held in DataFrames.

Each round points every node at the smallest node it knows of, first for its
larger neighbours and then for its smaller ones. The edges turn into stars
around the smallest node of each component within a number of rounds that grows
with the logarithm of the component's size. No round gathers a node's
neighbours in one place: minima are combined before the shuffle and joined back.
"""

from __future__ import annotations

import gc

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.sources.warehouse import shared_dir


def cut(df: DataFrame) -> DataFrame:
    """Compute `df` once and keep it in the shared checkpoint folder.

    Later steps read the kept rows, so a lost executor costs no recomputation of
    what came before, and identifiers drawn on the way stay as they are. Spark
    deletes the files after the result is no longer referenced where
    `spark.cleaner.referenceTracking.cleanCheckpoints` is on.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def drop_leftovers(spark: SparkSession) -> None:
    """Let Spark delete shuffle files and checkpoints that no result refers to any more.

    Spark does so when the objects that stand for them are collected, which may
    otherwise come long after the disks of the executors are full.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def _to_smallest(edges: DataFrame, larger: bool) -> DataFrame:
    """Link the larger (or else the smaller) neighbours of each node to its smallest neighbour."""
    both = edges.select("u", "v")
    if larger:
        both = both.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    near = both.filter("v > u") if larger else both
    linked = near.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    if not larger:
        linked = linked.union(least.select("u", F.col("m").alias("v")))
    return linked.filter("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """`node`, `component` (the smallest node it can reach) for each node with an edge to another node.

    Edges may repeat and point either way; an edge from a node to itself or to
    null counts for nothing. Columns `a` and `b` are integers.
    """
    now = cut(
        edges.filter(F.col(a) != F.col(b))
        .select(F.greatest(a, b).cast("long").alias("u"), F.least(a, b).cast("long").alias("v"))
        .distinct()
    )
    state = None
    while True:
        print_of = now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if print_of == state or not print_of[0]:
            break
        state = print_of
        now = cut(_to_smallest(_to_smallest(now, larger=True), larger=False))
    members = now.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return members.union(now.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())


def local_roots(near: np.ndarray, left: np.ndarray, right: np.ndarray, same: bool) -> dict[int, int]:
    """Smallest node that each node reaches through links between two blocks, given as a matrix."""
    a, b = left.copy(), right.copy()
    top = np.iinfo(np.int64).max
    while True:
        b_new = np.minimum(b, np.where(near, a[:, None], top).min(axis=0, initial=top))
        a_new = np.minimum(a, np.where(near, b_new[None, :], top).min(axis=1, initial=top))
        if same:
            a_new = b_new = np.minimum(a_new, b_new)
        if (a_new == a).all() and (b_new == b).all():
            return dict(zip(left, a, strict=True)) | dict(zip(right, b, strict=True))
        a, b = a_new, b_new
