"""Text quality from a generalised additive model with pairwise interactions.

A text is described by a few shares and means. Each is cut into bins, and the
model is one lookup table per feature plus one per chosen pair of features. The
tables are learned by boosting shallow trees in turn, one feature after the
other, in many small steps. A score is the sum of a text's table entries, so
scoring is one array addition per table and every score can be read off its terms.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import textarrays as ta

#: Most labelled texts a model is fitted on; they are drawn by a hash of their doc_id.
TRAINING_ROWS = 20_000
ACCEPTED = 0.3
BINS = 32
PAIR_BINS = 8
FEATURES = [
    "log_bytes", "word_bytes", "words_per_line", "upper", "digits", "stops", "bangs", "bars", "symbols",
    "other_marks", "wide", "repeated_next",
]


def _byte_classes() -> np.ndarray:
    """One column per counted kind of byte."""
    kinds = [range(65, 91), range(48, 58), b".,;:?", b"!", b"|", b"#$%&*", b"\"'()+-/<=>@[\\]^_`{}~", range(128, 256)]
    table = np.zeros((len(kinds), 256), dtype=bool)
    for row, kind in zip(table, kinds, strict=True):
        row[list(kind)] = True
    return table


_KINDS = _byte_classes()


def describe(texts: ta.Texts) -> np.ndarray:
    """The features of each text, a row each; a text without words has zeros only."""
    w = ta.words(texts)
    size, count = np.diff(texts.bounds), np.diff(w.bounds)

    def total(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[bounds])

    h = ta.range_hashes(texts.data, w.start, w.end, lower=True)
    same = np.zeros(len(h), dtype=bool)
    same[1:] = h[1:] == h[:-1]
    words = np.maximum(count, 1)
    letters = total(w.end - w.start, w.bounds)
    lines = total(texts.data == 0x0A, texts.bounds) + 1
    counted = [total(kind[texts.data], texts.bounds) / np.maximum(letters, 1) for kind in _KINDS]
    out = np.column_stack(
        [np.log1p(size), letters / words, count / lines, *counted, total(same, w.bounds) / words]
    )
    out[count == 0] = 0
    return out


@dataclass
class AdditiveModel:
    """Lookup tables on binned features; scores are log odds before `score` turns them to shares."""

    base: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: list[tuple[int, int]] = field(default_factory=list)
    pair_edges: list[np.ndarray] = field(default_factory=list)
    pair_tables: list[np.ndarray] = field(default_factory=list)

    def score(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.base)
        for k, (edges, table) in enumerate(zip(self.edges, self.tables, strict=True)):
            total += table[np.searchsorted(edges, x[:, k], side="right")]
        if self.pairs:
            coarse = [np.searchsorted(e, x[:, k], side="right") for k, e in enumerate(self.pair_edges)]
            for (i, j), table in zip(self.pairs, self.pair_tables, strict=True):
                total += table[coarse[i], coarse[j]]
        return 1 / (1 + np.exp(-np.clip(total, -40, 40)))


def _gain(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    return g * g / (h + 1.0)


def _shallow_tree(g: np.ndarray, h: np.ndarray, depth: int = 2) -> np.ndarray:
    """Value for each bin from a tree of at most `depth` levels over summed gradients."""
    value = np.full(len(g), g.sum() / (h.sum() + 1.0))
    if depth and len(g) > 1:
        left_g, left_h = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
        gain = _gain(left_g, left_h) + _gain(g.sum() - left_g, h.sum() - left_h)
        at = int(gain.argmax()) + 1
        if gain[at - 1] > _gain(g.sum(), h.sum()) + 1e-9:
            value[:at], value[at:] = _shallow_tree(g[:at], h[:at], depth - 1), _shallow_tree(g[at:], h[at:], depth - 1)
    return value


def _quarters(g: np.ndarray, h: np.ndarray) -> tuple[float, np.ndarray]:
    """Best split of a grid into four parts, as its gain and a value for each cell."""
    cg, ch = (np.pad(m, ((1, 0), (1, 0))).cumsum(0).cumsum(1) for m in (g, h))
    best, out = 0.0, np.zeros(g.shape)
    for i in range(1, len(g)):
        for j in range(1, g.shape[1]):
            parts = []
            for a, b in ((0, i), (i, len(g))):
                for c, d in ((0, j), (j, g.shape[1])):
                    parts.append((a, b, c, d, *(m[b, d] - m[a, d] - m[b, c] + m[a, c] for m in (cg, ch))))
            gain = sum(_gain(p[4], p[5]) for p in parts)
            if gain > best:
                best = gain
                for a, b, c, d, pg, ph in parts:
                    out[a:b, c:d] = pg / (ph + 1.0)
    return best, out


def fit(x: np.ndarray, y: np.ndarray, rounds: int = 150, rate: float = 0.1, n_pairs: int = 4) -> AdditiveModel:
    """Learn the tables for labels 0 and 1. Without both labels the score is the same for all texts."""
    share = (y.sum() + 1) / (len(y) + 2)
    inner = lambda bins: np.linspace(0, 1, bins + 1)[1:-1]
    edges = [np.unique(np.quantile(c, inner(BINS))) if len(y) else np.zeros(0) for c in x.T]
    model = AdditiveModel(float(np.log(share / (1 - share))), edges, [np.zeros(len(e) + 1) for e in edges])
    if not 0 < y.sum() < len(y):
        return model
    bins = [np.searchsorted(e, c, side="right") for e, c in zip(edges, x.T, strict=True)]
    f = np.full(len(y), model.base)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-f))
        return y - p, p * (1 - p)

    for _ in range(rounds):
        for table, b in zip(model.tables, bins, strict=True):
            g, h = slopes()
            step = rate * _shallow_tree(np.bincount(b, g, len(table)), np.bincount(b, h, len(table)))
            table += step
            f += step[b]
    model.pair_edges = [np.unique(np.quantile(c, inner(PAIR_BINS))) for c in x.T]
    coarse = [np.searchsorted(e, c, side="right") for e, c in zip(model.pair_edges, x.T, strict=True)]
    shape = lambda i, j: (len(model.pair_edges[i]) + 1, len(model.pair_edges[j]) + 1)

    def grid(values: np.ndarray, i: int, j: int) -> np.ndarray:
        rows, cols = shape(i, j)
        return np.bincount(coarse[i] * cols + coarse[j], values, rows * cols).reshape(rows, cols)

    g, h = slopes()
    gains = {(i, j): _quarters(grid(g, i, j), grid(h, i, j))[0] for i, j in combinations(range(x.shape[1]), 2)}
    model.pairs = sorted(gains, key=gains.get, reverse=True)[:n_pairs]
    model.pair_tables = [np.zeros(shape(i, j)) for i, j in model.pairs]
    for _ in range(rounds // 3):
        for (i, j), table in zip(model.pairs, model.pair_tables, strict=True):
            g, h = slopes()
            step = rate * _quarters(grid(g, i, j), grid(h, i, j))[1]
            table += step
            f += step[coarse[i], coarse[j]]
    return model


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in ta.text_slices(batch.column("text")):
            part = batch.slice(texts.first, len(texts))
            yield pa.RecordBatch.from_arrays(
                [part.column("quality"), *(pa.array(c) for c in describe(texts).T)], names=["quality", *FEATURES]
            )


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> AdditiveModel:
    """A model from at most `rows` labelled texts. Labels other than 0 and 1 and rows without doc_id are left out."""
    chosen = (
        labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)")
        .select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("int").alias("quality"))
        .groupBy("doc_id").agg(F.max("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    )
    # At most `rows` pairs of numbers, so every task can hold them.
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("quality", "text")
    columns = "quality int, " + ", ".join(f"{c} double" for c in FEATURES)
    table = texts.mapInArrow(_features, columns).toPandas()
    return fit(table[FEATURES].to_numpy(dtype=np.float64), table["quality"].to_numpy(dtype=np.float64))


def with_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """The documents as `doc` with `score`, from 0 to 1: how likely the text is a good one.

    Null and empty texts are scored as texts without words.
    """

    def score(column: pa.Array) -> Iterator[np.ndarray]:
        for texts in ta.text_slices(column):
            yield model.score(describe(texts))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.zeros(0), *score(batch.column("doc").field("text"))]
            yield batch.append_column("score", pa.array(np.concatenate(found)))

    rows = docs.select(F.struct("*").alias("doc"))
    schema = rows.withColumn("score", F.lit(0.0)).schema
    return rows.mapInArrow(scored, schema)


def held_out(column: str = "doc_id"):
    """Whether a document is kept apart for evaluation; labels of these are never learned from."""
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit(""))) % 5 == 0


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its quality score and the decision taken on it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    found = with_quality(docs.select("doc_id", "text"), train(docs, labels.filter(~held_out())))
    return found.select(
        "doc.doc_id", held_out("doc.doc_id").alias("held_out"), "score", (F.col("score") >= ACCEPTED).cast("int").alias("predicted")
    )


def good_documents(docs: DataFrame, labels: DataFrame, accepted: float = ACCEPTED) -> DataFrame:
    """The documents whose score reaches `accepted`, columns unchanged."""
    return with_quality(docs, train(docs, labels.filter(~held_out()))).filter(F.col("score") >= accepted).select("doc.*")
