"""Nearest neighbours through a navigable small-world graph for each shard.

Every shard of the vectors gets a hierarchy of graphs: the lowest holds all its
vectors, each higher one a random part of the one below. Neighbours are flat
arrays of positions. Vectors are inserted in batches and queries answered in
batches, so each step of the walk is one array operation for all of them.
Queries visit every shard and the shards' results are merged. The walk compares in
single precision; what it finds is ranked in double precision, and where single
precision cannot tell the nearest from the rest, the whole shard is.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.graph import cut
from starmart.llm.vectors import cosines, directions, distinct_vectors, matrix, unit, usable

NEIGHBOURS = 32
BREADTH = 96
SHARD_VECTORS = 4096
QUERY_BLOCK = 8192
BATCH = 512
#: Differences of cosines that single precision may not show.
UNSURE = 2e-6


def walk(x: np.ndarray, links: np.ndarray, queries: np.ndarray, entries: np.ndarray, breadth: int) -> np.ndarray:
    """Positions of the `breadth` nearest vectors found for each query, nearest first, -1 where there are fewer.

    `links` holds each vector's neighbours, -1 for none; a row of `entries` is where a query starts.
    """
    n, wide = len(queries), 4
    seen = np.zeros((n, len(x)), dtype=bool)
    found = np.full((n, breadth), -1)
    near = np.full((n, breadth), -np.inf, dtype=np.float32)
    done = np.ones((n, breadth), dtype=bool)
    rows, new = np.arange(n), entries
    while len(rows):
        new = np.sort(new, axis=1)
        fresh = new >= 0
        fresh[:, 1:] &= new[:, 1:] != new[:, :-1]
        fresh &= ~seen[rows[:, None], np.maximum(new, 0)]
        r, c = np.nonzero(fresh)
        seen[rows[r], new[r, c]] = True
        close = np.full(new.shape, -np.inf, dtype=np.float32)
        close[r, c] = np.einsum("ij,ij->i", x[new[r, c]], queries[rows[r]])
        all_found = np.concatenate([found[rows], np.where(fresh, new, -1)], axis=1)
        all_near = np.concatenate([near[rows], close], axis=1)
        all_done = np.concatenate([done[rows], ~fresh], axis=1)
        order = np.argsort(-all_near, axis=1, kind="stable")[:, :breadth]
        found[rows], near[rows], done[rows] = (np.take_along_axis(m, order, axis=1) for m in (all_found, all_near, all_done))
        rows = rows[~done[rows].all(axis=1)]
        # The nearest few not yet visited come next.
        pick = np.argsort(done[rows], axis=1, kind="stable")[:, :wide]
        open_ = ~np.take_along_axis(done[rows], pick, axis=1)
        at = np.where(open_, np.take_along_axis(found[rows], pick, axis=1), -1)
        done[rows[:, None], pick] = True
        new = np.where(at[:, :, None] >= 0, links[np.maximum(at, 0)], -1).reshape(len(rows), wide * links.shape[1])
    return found


def choose(x: np.ndarray, own: np.ndarray, near: np.ndarray, size: int) -> np.ndarray:
    """`size` neighbours for each row of `own` out of `near` (nearest first, -1 for none).

    A candidate nearer to a chosen neighbour than to the vector itself waits until
    the others are served, so links lead in different directions.
    """
    near = near[:, : 2 * size]
    there = near >= 0
    v = x[np.maximum(near, 0)]
    to_own = np.where(there, np.einsum("nkd,nd->nk", v, x[own]), -np.inf)
    between = np.matmul(v, v.transpose(0, 2, 1))
    taken = np.zeros(near.shape, dtype=bool)
    for k in range(near.shape[1]):
        taken[:, k] = there[:, k] & ~((between[:, k] > to_own[:, k, None]) & taken).any(axis=1) & (taken.sum(axis=1) < size)
    order = np.argsort(np.where(taken, 0, np.where(there, 1, 2)), axis=1, kind="stable")[:, :size]
    out = np.take_along_axis(near, order, axis=1)
    return np.pad(out, ((0, 0), (0, size - out.shape[1])), constant_values=-1)


def _nearest_first(x: np.ndarray, own: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Candidates of each row without repeats and the row itself, nearest first."""
    others = np.sort(others, axis=1)
    there = (others >= 0) & (others != own[:, None])
    there[:, 1:] &= others[:, 1:] != others[:, :-1]
    close = np.where(there, np.einsum("nkd,nd->nk", x[np.maximum(others, 0)], x[own]), -np.inf)
    order = np.argsort(-close, axis=1, kind="stable")
    return np.take_along_axis(np.where(there, others, -1), order, axis=1)


def build(x: np.ndarray, size: int = NEIGHBOURS, breadth: int = BREADTH, seed: int = 3) -> list[np.ndarray]:
    """Links of each level over unit vectors, lowest first. Vectors of higher levels stand first in `x`'s order."""
    rng = np.random.default_rng(seed)
    level = np.sort((-np.log(rng.random(len(x))) / np.log(size / 2)).astype(int))[::-1]
    levels: list[np.ndarray] = []
    for depth in range(level[0], -1, -1):
        n = int((level >= depth).sum())
        links = np.full((n, size), -1)
        start = 0
        while start < n:
            own = np.arange(start, min(n, start + BATCH))
            mates = np.argsort(-(x[own] @ x[own].T), axis=1)[:, : breadth + 1] + start
            near = mates
            if start:
                found = walk(x[:start], links[:start], x[own], descend(x, levels, x[own], start), breadth)
                near = np.concatenate([found, mates], axis=1)
            near = _nearest_first(x, own, near)
            links[own] = choose(x, own, near, size)
            to, back = links[own].ravel(), np.repeat(own, size)
            back, to = back[to >= 0], to[to >= 0]
            order = np.lexsort((-np.einsum("ij,ij->i", x[to], x[back]), to))
            to, back = to[order], back[order]
            rank = np.arange(len(to)) - np.searchsorted(to, to)
            touched = np.unique(to)
            more = np.full((len(touched), size), -1)
            keep = rank < size
            more[np.searchsorted(touched, to[keep]), rank[keep]] = back[keep]
            both = _nearest_first(x, touched, np.concatenate([links[touched], more], axis=1))
            links[touched] = choose(x, touched, both, size)
            start = own[-1] + 1
        levels.insert(0, links)
    return levels


def descend(x: np.ndarray, levels: list[np.ndarray], queries: np.ndarray, limit: int | None = None) -> np.ndarray:
    """Where each query enters the level below `levels`, having walked down from the top."""
    entry = np.zeros((len(queries), 1), dtype=np.int64)
    for links in reversed(levels):
        entry = walk(x[: len(links)], links, queries, entry, 8)
        if limit is not None:
            entry = np.where(entry < limit, entry, 0)
    return entry


def _index(rows: pd.DataFrame) -> pd.DataFrame:
    """One row for a shard: its vectors and the flat neighbour arrays of its levels."""
    rows = rows.sort_values("node")
    x = matrix(rows["vector"])
    levels = build(unit(x))
    return pd.DataFrame(
        {
            "width": [x.shape[1]], "shard": rows["shard"].iloc[:1].to_numpy(), "nodes": [rows["node"].to_numpy()], "least_ids": [rows["least_id"].to_numpy()],
            "vectors": [x.ravel()], "sizes": [np.array([len(m) for m in levels])],
            "neighbours": [np.concatenate([m.ravel() for m in levels]).astype(np.int32)],
        }
    )


def _best_candidates(found: np.ndarray, x: np.ndarray, queries: np.ndarray, ids: np.ndarray, best: int) -> tuple[np.ndarray, np.ndarray]:
    """Query and position of the `best` nearest of each query's candidates; equally near ones go by `ids`."""
    score = np.where(found >= 0, np.einsum("qkd,qd->qk", x[found], queries), -np.inf)
    ranked = -np.sort(-score, axis=1)
    last = ranked[:, -1]
    unsure = np.isfinite(last) & (last >= ranked[:, min(best, ranked.shape[1]) - 1] - UNSURE)
    chosen = []
    for i, doubt in enumerate(unsure):
        at = np.arange(len(x)) if doubt else found[i][found[i] >= 0]
        near = np.einsum("kd,d->k", x, queries[i]) if doubt else score[i][found[i] >= 0]
        chosen.append(at[np.lexsort((ids[at], -near))[:best]])
    return np.repeat(np.arange(len(found)), [len(c) for c in chosen]), np.concatenate(chosen)


def _search(best: int):
    def search(queries: pd.DataFrame, index: pd.DataFrame) -> pd.DataFrame:
        if not len(queries) or not len(index):
            return pd.DataFrame({"query_id": [], "node": [], "score": []})
        row = index.iloc[0]
        x = row["vectors"].reshape(-1, row["width"])
        ends = np.cumsum(row["sizes"]) * NEIGHBOURS
        levels = [m.reshape(-1, NEIGHBOURS) for m in np.split(row["neighbours"], ends[:-1])]
        exact, small, out = directions(x), unit(x), []
        for i in range(0, len(queries), BATCH):
            part = queries.iloc[i : i + BATCH]
            q = matrix(part["vector"])
            found = walk(small, levels[0], unit(q), descend(small, levels[1:], unit(q)), BREADTH)
            # One more than asked for, as a query may find itself.
            at, near = _best_candidates(found, exact, directions(q), row["least_ids"], best + 1)
            out.append(
                pd.DataFrame({"query_id": part["vec_id"].to_numpy()[at], "node": row["nodes"][near], "score": cosines(q[at], x[near])})
            )
        return pd.concat(out)

    return search


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The `k` nearest rows found for each query row by cosine: `query_id`, `rank`, `vec_id`, `score`.

    Both tables have `vec_id` and `embedding`. A row is no neighbour of its own
    vec_id. Scores are cosines in double precision; ties go to the smaller vec_id.
    Rows without a direction take no part, and vectors are only compared with
    those of their own length. Equal vectors are indexed once, whatever their
    number. Repeated queries give one answer. With fewer rows than `k`, all come back.
    """
    points = cut(distinct_vectors(usable(vectors), k + 1).withColumn("node", F.monotonically_increasing_id()))
    shards = points.count() // SHARD_VECTORS + 1
    dealt = points.select(
        F.size("vector").alias("width"), F.pmod(F.xxhash64("vector"), F.lit(shards)).cast("int").alias("shard"), "node", "vector",
        F.col("vec_ids")[0].alias("least_id"),
    )
    index = cut(
        dealt.groupBy("width", "shard").applyInPandas(
            _index, "width int, shard int, nodes array<long>, least_ids array<long>, vectors array<double>, sizes array<int>, neighbours array<int>"
        )
    )
    asked = usable(queries).dropDuplicates(["vec_id", "vector"])
    blocks = asked.count() // QUERY_BLOCK + 1
    asked = asked.select(
        F.size("vector").alias("width"), F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"),
        F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("part"), "vec_id", "vector",
    )
    index = index.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    keys = ["width", "shard", "part"]
    found = asked.groupBy(*keys).cogroup(index.groupBy(*keys)).applyInPandas(_search(k), "query_id long, node long, score double")
    rows = found.join(points.select("node", F.explode("vec_ids").alias("vec_id")), "node").filter("vec_id <> query_id")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        rows.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
        .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def neighbours_of_every_fiftieth(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of each one whose vec_id is divisible by 50, out of all."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest(vectors, vectors.filter("vec_id % 50 = 0"))
