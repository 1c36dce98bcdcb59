"""Near-duplicate vectors through a neighbour graph refined by NN-descent.

Random hyperplanes give each vector its first neighbours, in as many tables as
find a link at the threshold with the wanted probability. Then every vector
introduces its neighbours, and those it is a neighbour of, to each other, and each
keeps the nearest it has met. Lists have a fixed length, so one that is full of
links may miss some. Vectors that meet are therefore also grouped by all their
links, whether the lists have room for them or not, and each group is compared in
full, block by block, which counts its links without writing them out. New tables
are drawn until the links of a sample show the wanted recall.
"""

from __future__ import annotations

from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.graph import connected_components, cut, local_roots
from starmart.llm.vectors import distinct_vectors, matrix, unit, usable

THRESHOLD = 0.95
LIST = 10
MEETING = 64
LARGEST_MEETING = 256
RECALL = 0.99
AUDITED = 200
BLOCK_VECTORS = 2048
#: Cosines in single precision may be off by this much.
SLACK = 1e-5
FOUND = "node long, near long, cosine double, way boolean"


def _best(own: np.ndarray, near: np.ndarray, nodes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The `size` nearest columns of each row as pairs with their cosine."""
    near = near.copy()
    near[own[:, None] == nodes[None]] = -np.inf
    k = min(size, len(nodes) - 1)
    at = np.argpartition(-near, k - 1, axis=1)[:, :k] if k < len(nodes) else np.argsort(-near, axis=1)
    return np.repeat(own, at.shape[1]), nodes[at].ravel(), np.take_along_axis(near, at, axis=1).ravel()


def _ways(linked: np.ndarray, nodes: np.ndarray, others: np.ndarray, same: bool) -> pd.DataFrame:
    """Each node that links connect to a smaller one, with the smallest it reaches."""
    a, b = linked.any(axis=1), linked.any(axis=0)
    roots = local_roots(linked[np.ix_(a, b)], nodes[a], others[b], same)
    node, near = np.array(list(roots), dtype=np.int64), np.array(list(roots.values()), dtype=np.int64)
    return pd.DataFrame({"node": node, "near": near, "cosine": np.nan, "way": True})[node != near]


def _meet(size: int, threshold: float):
    """Compare all members of each meeting in a batch of them; keep each one's nearest and the ways through links."""

    def meet(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["meeting", "node"])
        x, nodes = unit(matrix(rows["vector"])), rows["node"].to_numpy()
        cuts = np.flatnonzero(np.diff(rows["meeting"].to_numpy(), prepend=rows["meeting"].iloc[0] - 1))
        out, ways = [], []
        for i, j in zip(cuts, [*cuts[1:], len(rows)], strict=True):
            if j - i > 1:
                near = x[i:j] @ x[i:j].T
                out.append(np.stack([np.asarray(c, dtype=np.float64) for c in _best(nodes[i:j], near, nodes[i:j], size)]))
                linked = near >= threshold - SLACK
                np.fill_diagonal(linked, False)
                if linked.any():
                    ways.append(_ways(linked, nodes[i:j], nodes[i:j], True))
        if not out:
            return pd.DataFrame({"node": [], "near": [], "cosine": [], "way": []})
        node, near, cosine = np.concatenate(out, axis=1)
        found = pd.DataFrame({"node": node.astype(np.int64), "near": near.astype(np.int64), "cosine": cosine, "way": False}).drop_duplicates(["node", "near"])
        found = found.sort_values("cosine", ascending=False).groupby("node").head(size)
        return pd.concat([found, *ways]).drop_duplicates(["node", "near", "way"])

    return meet


def _keep_nearest(found: DataFrame, size: int) -> DataFrame:
    """The `size` nearest of each node, and all ways."""
    order = Window.partitionBy("node", "way").orderBy(F.desc("cosine"), "near")
    return (
        found.groupBy("node", "near", "way").agg(F.max("cosine").alias("cosine"))
        .withColumn("rank", F.row_number().over(order)).filter(F.col("way") | (F.col("rank") <= size))
        .select("node", "near", "cosine", "way")
    )


def _introduce(meetings: DataFrame, points: DataFrame, size: int, batches: int, threshold: float) -> DataFrame:
    """New neighbours and ways of the nodes that share a meeting; a large meeting is held in parts of about `LARGEST_MEETING`."""
    sizes = meetings.groupBy("meeting").agg(F.ceil(F.count("*") / LARGEST_MEETING).alias("parts"))
    split = meetings.join(sizes, "meeting").select(
        F.xxhash64("meeting", F.pmod(F.xxhash64("node", "meeting"), "parts")).alias("meeting"), "node"
    )
    return (
        split.join(points.select("node", "vector"), "node")
        .groupBy(F.pmod("meeting", F.lit(batches)).alias("batch")).applyInPandas(_meet(size, threshold), FOUND)
    )


def hyperplane_tables(n: int, threshold: float, recall: float) -> tuple[int, int]:
    """Number of tables, and of hyperplanes in each, that bring two of `n` vectors at the threshold together with probability `recall`."""
    bits = max(1, int(np.log2(max(2, n / MEETING))))
    together = (1 - np.arccos(threshold) / np.pi) ** bits
    tables = 1
    while 1 - (1 - together) ** tables < recall:
        tables += 1
    return tables, bits


def _first_meetings(points: DataFrame, width: int, tables: int, bits: int, seed: int) -> DataFrame:
    """Nodes on the same side of a few random hyperplanes meet, in each of several tables."""
    planes = np.random.default_rng(seed).normal(size=(tables * bits, width)).astype(np.float32)

    def side(vectors: pd.Series) -> pd.Series:
        code = ((unit(matrix(vectors)) @ planes.T) > 0).reshape(-1, tables, bits) @ (1 << np.arange(bits, dtype=np.int64))
        return pd.Series(list(code * tables + np.arange(tables)))

    return points.select("node", F.explode(F.pandas_udf(side, "array<long>")("vector")).alias("meeting"))


def _reach(threshold: float):
    """Ways through the links of one block's vectors with those of another."""

    def reach(rows: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        if not len(rows) or not len(others):
            return pd.DataFrame({"node": [], "near": [], "cosine": [], "way": []})
        # A vector on both sides is linked to itself, which ties its two places together.
        linked = unit(matrix(rows["vector"])) @ unit(matrix(others["vector"])).T >= threshold - SLACK
        return _ways(linked, rows["node"].to_numpy(), others["node"].to_numpy(), False)

    return reach


def _between_groups(meetings: DataFrame, points: DataFrame, groups: DataFrame, threshold: float) -> DataFrame:
    """Ways between the groups of each meeting that was held in parts.

    Two groups need comparing only where one is not the meeting's largest, so a
    meeting within one group costs nothing.
    """
    placed = meetings.join(groups, "node", "left").select("meeting", "node", F.coalesce("component", "node").alias("component"))
    shares = placed.groupBy("meeting", "component").agg(F.count("*").alias("n"))
    split = shares.groupBy("meeting").agg(F.sum("n").alias("members"), F.max(F.struct("n", "component")).alias("main")).filter(
        (F.col("members") > LARGEST_MEETING) & (F.col("members") > F.col("main.n"))
    )
    sides = split.select(
        "meeting", F.col("main.component").alias("main"),
        F.ceil((F.col("members") - F.col("main.n")) / BLOCK_VECTORS).cast("int").alias("lows"),
        F.ceil(F.col("members") / BLOCK_VECTORS).cast("int").alias("highs"),
    )
    rows = cut(placed.join(sides, "meeting")).join(points.select("node", "vector"), "node")

    def block(n: str) -> Column:
        return F.pmod(F.xxhash64("node"), n).cast("int")

    def every(n: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(n) - 1))

    left = rows.filter("component <> main").select("meeting", block("lows").alias("low"), every("highs").alias("high"), "node", "vector")
    right = rows.select("meeting", every("lows").alias("low"), block("highs").alias("high"), "node", "vector")
    right = right.toDF(*right.columns)  # own column identities: both sides come from the same rows
    keys = ["meeting", "low", "high"]
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(_reach(threshold), FOUND)


def _audit(points: DataFrame, groups: DataFrame, threshold: float) -> float:
    """Share of all links of `AUDITED` vectors known to have some, compared with all others, that stay inside their group."""
    placed = points.join(groups, "node", "left").select("node", "component", "vector")
    sample = placed.filter("component IS NOT NULL").orderBy(F.xxhash64("node"), "node").limit(AUDITED).toPandas()
    if not len(sample):
        return 1.0
    own, group, x = sample["node"].to_numpy(), sample["component"].to_numpy(), unit(matrix(sample["vector"]))

    def links(batches):
        for rows in batches:
            if len(rows):
                near = (x @ unit(matrix(rows["vector"])).T >= threshold) & (own[:, None] != rows["node"].to_numpy()[None])
                held = near & (group[:, None] == rows["component"].to_numpy()[None])
                yield pd.DataFrame({"links": [near.sum()], "held": [held.sum()]})

    found, all_ = placed.mapInPandas(links, "links long, held long").agg(F.sum("held"), F.sum("links")).first()
    return found / all_ if all_ else 1.0


def linked_groups(points: DataFrame, threshold: float, recall: float) -> DataFrame:
    """`node`, `component` of the vectors with links: those that links connect have one component."""
    n = points.count()
    if n < 2:
        return points.selectExpr("node", "node AS component").limit(0)
    width = len(points.select("vector").first()[0])
    batches = n // 4096 + 1
    tables, bits = hyperplane_tables(n, threshold, recall)
    for draw in count():
        first = cut(_first_meetings(points, width, tables, bits, 11 + draw))
        met = _introduce(first, points, LIST, batches, threshold)
        graph = cut(_keep_nearest(graph.unionByName(met) if draw else met, LIST))
        near = graph.filter("NOT way")
        meetings = (
            near.select(F.col("node").alias("meeting"), F.col("near").alias("node"))
            .union(near.select(F.col("near").alias("meeting"), "node"))
            .union(points.select(F.col("node").alias("meeting"), "node"))
        ).distinct()
        graph = cut(_keep_nearest(graph.unionByName(_introduce(meetings, points, LIST, batches, threshold)), LIST))
        ways = graph.filter("way").select("node", "near")
        groups = cut(connected_components(ways.union(groups) if draw else ways, "node", "near"))
        joined = cut(_between_groups(first, points, groups, threshold).select("node", "near"))
        if not joined.isEmpty():
            groups = cut(connected_components(groups.union(joined), "node", "component"))
        if _audit(points, groups, threshold) >= recall:
            return groups


def _compare(threshold: float):
    """Links of one block's vectors with those of another, as counts and a way to the least node reached."""

    def compare(rows: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        if not len(rows) or not len(others):
            return pd.DataFrame({"node": [], "n_links": [], "near": []})
        a, b = matrix(rows["vector"]), matrix(others["vector"])
        a, b = (m / np.abs(m).max(axis=1, keepdims=True) for m in (a, b))
        a, b = (m / np.linalg.norm(m, axis=1, keepdims=True) for m in (a, b))
        nodes, near = rows["node"].to_numpy(), others["node"].to_numpy()
        linked = (a @ b.T >= threshold) & (nodes[:, None] != near[None])
        roots = local_roots(linked, nodes, near, False)
        found = pd.DataFrame({"node": nodes, "n_links": linked @ others["copies"].to_numpy(), "near": [roots[i] for i in nodes.tolist()]})
        return found[linked.any(axis=1)]

    return compare


def linked_vectors(vectors: DataFrame, threshold: float = THRESHOLD, recall: float = RECALL) -> DataFrame:
    """`vec_id`, `n_links`, `component_id` and `kept` for each row of `vec_id` and `embedding`.

    Rows are linked when their cosine in double precision reaches the threshold.
    `component_id` is the smallest vec_id that a row reaches through links, and
    `kept` marks that row. Vectors without a direction (null, zero or not finite
    in a component) have no links and are kept. Shorter vectors count as ending
    in zeros. Repeated rows are linked to each other. A row without vec_id has no
    links and a null component.
    """
    good = usable(vectors)
    width = good.agg(F.max(F.size("vector"))).first()[0] or 0
    good = cut(good.select("vec_id", F.expr(f"concat(vector, array_repeat(0D, {width} - size(vector)))").alias("vector")))
    points = cut(distinct_vectors(good, 1).select("vector", "copies", F.col("vec_ids")[0].alias("least_id"), F.monotonically_increasing_id().alias("node")))
    groups = linked_groups(points, threshold, recall)
    sizes = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_VECTORS).cast("int").alias("blocks"))
    members = groups.join(sizes, "component").join(points, "node").withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    left = members.select("component", F.col("block").alias("low"), every.alias("high"), "node", "vector")
    right = members.select("component", every.alias("low"), F.col("block").alias("high"), "node", "vector", "copies")
    right = right.toDF(*right.columns)  # own column identities: both sides come from the same rows
    keys = ["component", "low", "high"]
    links = cut(left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(_compare(threshold), "node long, n_links long, near long"))
    parts = connected_components(links, "node", "near").join(points.select("node", "least_id"), "node")
    least = parts.groupBy("component").agg(F.min("least_id").alias("component_id"))
    found = (
        points.select("node", "vector", "copies", "least_id")
        .join(links.groupBy("node").agg(F.sum("n_links").alias("n_links")), "node", "left")
        .join(parts.join(least, "component").select("node", "component_id"), "node", "left")
        .select(
            "vector", (F.col("copies") - 1 + F.coalesce("n_links", F.lit(0))).alias("n_links"),
            F.coalesce("component_id", "least_id").alias("component_id"),
        )
    )
    known = good.join(found, "vector").select("vec_id", "n_links", "component_id")
    # One row of each vec_id in the answer for every row that came in.
    rest = vectors.selectExpr("CAST(vec_id AS long) AS vec_id").exceptAll(good.select("vec_id"))
    alone = rest.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return known.union(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector with its near duplicates counted and the one that stands for its group."""
    return linked_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
