"""Exact Jaccard links inside families of possibly similar shingle sets.

Hashing brings similar sets into common buckets. Each set is tied to one other
member of each of its buckets, never to all of them, and the sets that hang
together this way form a family, which holds every candidate pair. A family is
dealt into blocks of bounded size and each pair of blocks is one task's work: a
product of two incidence matrices gives all exact intersections. What leaves
such a task is one row per set, with its number of links and a set it is linked
to, so the pairs themselves are never written out, whatever a family's size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.graph import connected_components, cut, local_roots

BLOCK_SETS = 256
COLUMNS = 1 << 13


def ties(buckets: DataFrame) -> DataFrame:
    """Edges `node`, `hub` that connect all nodes of each bucket; columns `bucket` and `node` come in."""
    least = F.min("node").over(Window.partitionBy("bucket"))
    return buckets.select("node", least.alias("hub")).filter("node <> hub").distinct()


def families(buckets: DataFrame) -> DataFrame:
    """`node`, `family`, `n_blocks`, `block` of every node that shares a bucket with another one."""
    members = cut(connected_components(ties(buckets), "node", "hub").withColumnRenamed("component", "family"))
    sizes = members.groupBy("family").agg(F.ceil(F.count("*") / BLOCK_SETS).cast("int").alias("n_blocks"))
    return members.join(sizes, "family").select(
        "node", "family", "n_blocks", F.pmod(F.xxhash64("node"), "n_blocks").cast("int").alias("block")
    )


def intersections(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Number of common values of each left and each right set, as a matrix."""
    a, b = np.concatenate(left), np.concatenate(right)
    common = np.intersect1d(a, b)
    out = np.zeros((len(left), len(right)), dtype=np.float32)
    if not len(common):
        return out

    def places(flat: np.ndarray, sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        at = np.minimum(np.searchsorted(common, flat), len(common) - 1)
        hit = common[at] == flat
        order = np.argsort(at[hit], kind="stable")
        return at[hit][order], row[hit][order]

    (ca, ra), (cb, rb) = places(a, left), places(b, right)
    for low in range(0, len(common), COLUMNS):
        width = min(COLUMNS, len(common) - low)
        parts = []
        for col, row, n in ((ca, ra, len(left)), (cb, rb, len(right))):
            i, j = np.searchsorted(col, [low, low + width])
            m = np.zeros((n, width), dtype=np.float32)
            m[row[i:j], col[i:j] - low] = 1
            parts.append(m)
        out += parts[0] @ parts[1].T
    return out


def _block_links(threshold: float):
    def links(rows: pa.Table) -> pa.Table:
        node, once = np.unique(rows["node"].to_numpy(), return_index=True)
        block, copies = (rows[c].to_numpy()[once] for c in ("block", "copies"))
        packed = rows["shingles"].to_pylist()
        i, j = rows["low"][0].as_py(), rows["high"][0].as_py()
        sides = [np.flatnonzero(block == k) for k in (i, j)]
        nodes, counts, linked = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], []
        if len(sides[0]) and len(sides[1]):
            sets = [[np.frombuffer(packed[once[k]], dtype=np.uint64) for k in side] for side in sides]
            sizes = [np.array([len(x) for x in s], dtype=np.float64) for s in sets]
            shared = intersections(*sets).astype(np.float64)
            near = shared >= threshold * (sizes[0][:, None] + sizes[1][None, :] - shared) - 1e-9
            if i == j:
                np.fill_diagonal(near, False)
            roots = local_roots(near, node[sides[0]], node[sides[1]], i == j)
            for own, other, hits in list(zip(sides, sides[::-1], (near, near.T), strict=True))[: 1 if i == j else 2]:
                has = hits.any(axis=1)
                nodes.append(node[own][has])
                counts.append((hits @ copies[other])[has])
                linked.extend(int(roots[n]) for n in nodes[-1])
        return pa.table({"node": np.concatenate(nodes), "n_links": np.concatenate(counts), "linked": pa.array(linked, pa.int64())})

    return links


def exact_links(sets: DataFrame, threshold: float) -> DataFrame:
    """`node`, `n_links`, `component` of the nodes with a link, from rows of a family's members.

    Comes in: `node`, `family`, `n_blocks`, `block`, `copies` (how many documents
    or paragraphs the set stands for) and `shingles` (its sorted distinct 64-bit
    hashes as bytes). `n_links` counts copies of linked sets.
    """
    other = F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))
    dealt = sets.select("*", other.alias("other")).select(
        "family", "node", "block", "copies", "shingles",
        F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
    )
    found = cut(
        dealt.groupBy("family", "low", "high").applyInArrow(
            _block_links(threshold), "node long, n_links long, linked long"
        )
    )
    groups = connected_components(found, "node", "linked")
    return found.groupBy("node").agg(F.sum("n_links").alias("n_links")).join(groups, "node")


def pack_sets(values: np.ndarray, bounds: np.ndarray) -> Iterator[bytes]:
    """Each group's sorted distinct values as bytes."""
    for i, j in zip(bounds[:-1], bounds[1:], strict=True):
        yield np.unique(values[i:j]).tobytes()
