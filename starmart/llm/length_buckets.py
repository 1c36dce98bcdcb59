"""Batches of documents of similar length, with the least padding.

Texts are cut into sequences of at most `longest` words. The histogram of all
sequence lengths, which has at most `longest` + 1 entries whatever the corpus, is
handed to a dynamic programme that places the bucket boundaries where the total
padding is smallest. Inside a bucket every sequence takes the same padded room,
so a batch within the token budget is a fixed number of sequences in a row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm import textarrays as ta
from starmart.llm.graph import cut

LONGEST = 2048
BUCKETS = 16
BUDGET = 16384
SHARD_ROWS = 50_000


def best_boundaries(counts: np.ndarray, buckets: int) -> list[int]:
    """Upper ends of at most `buckets` ranges of length that together need the least padding.

    `counts[n]` is the number of sequences of length n. Each sequence is padded to
    the upper end of its range, and the last end is the largest length there is.
    """
    lengths = np.flatnonzero(counts)
    if not len(lengths):
        return []
    n = np.concatenate([[0], np.cumsum(counts[lengths])]).astype(np.float64)
    # Room taken is what padding adds to the fixed number of tokens: least room, least padding.
    best = np.concatenate([[0.0], np.full(len(lengths), np.inf)])
    choices = []
    for _ in range(min(buckets, len(lengths))):
        room = np.full(len(best), np.inf)
        came = np.zeros(len(best), dtype=np.int64)
        for j in range(1, len(best)):
            cost = best[:j] + (n[j] - n[:j]) * lengths[j - 1]
            came[j] = cost.argmin()
            room[j] = cost[came[j]]
        choices.append(came)
        best = room
    ends, j = [], len(lengths)
    for came in reversed(choices):
        ends.append(int(lengths[j - 1]))
        j = came[j]
    return ends[::-1]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in ta.text_slices(batch.column("text")):
            ids = batch.column("doc_id").slice(texts.first, len(texts))
            yield pa.RecordBatch.from_arrays([ids, pa.array(np.diff(ta.words(texts).bounds))], names=["doc_id", "n_words"])


def _sequence_texts(longest: int):
    """The sequences of each text, with the text between their first and last word."""

    def sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in ta.text_slices(batch.column("text")):
                w = ta.words(texts)
                n = np.maximum(1, -(-np.diff(w.bounds) // longest))
                doc = np.repeat(np.arange(len(texts)), n)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(n) - n, n)
                first = w.bounds[doc] + piece * longest
                size = np.minimum(longest, w.bounds[doc + 1] - first)
                data = texts.data.tobytes()
                text = [data[w.start[i] : w.end[i + k - 1]].decode() if k else "" for i, k in zip(first.tolist(), size.tolist(), strict=True)]
                ids = batch.column("doc_id").slice(texts.first, len(texts)).take(pa.array(doc))
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(piece.astype(np.int32)), pa.array(piece * longest), pa.array(size.astype(np.int32)), pa.array(text, pa.string())],
                    names=["doc_id", "piece", "first_word", "n_words", "text"],
                )

    return sequences


def pack(
    docs: DataFrame, longest: int = LONGEST, buckets: int = BUCKETS, budget: int = BUDGET, with_text: bool = False
) -> DataFrame:
    """One row per sequence: which words of which document, its bucket and its batch.

    Returns `doc_id`, `piece` (from 0), `first_word`, `n_words`, `padded` (the
    bucket's length), `batch` (from 0 in each bucket) and, if wanted, the `text` of
    the sequence. A batch holds as many
    sequences as fit into `budget` padded words; only the last of a bucket may
    hold fewer. A text without words, null included, is one sequence of length 0.
    Repeated rows are packed as often as they occur. `budget` is at least `longest`.
    """
    if budget < longest:
        raise ValueError("the budget must hold the longest sequence")
    slim = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    lengths = slim.mapInArrow(_count_words, "doc_id long, n_words long")
    pieces = cut(
        slim.mapInArrow(_sequence_texts(longest), "doc_id long, piece int, first_word long, n_words int, text string")
        if with_text
        else lengths.select(
            "doc_id", "n_words",
            F.explode(F.expr(f"sequence(0, greatest(0, cast((n_words - 1) div {longest} AS int)))")).alias("piece"),
        ).select(
            "doc_id", "piece", (F.col("piece").cast("long") * longest).alias("first_word"),
            F.expr(f"least({longest}, n_words - piece * {longest})").cast("int").alias("n_words"),
        )
    )
    histogram = pieces.groupBy("n_words").count().collect()
    counts = np.zeros(longest + 1, dtype=np.int64)
    for row in histogram:
        counts[row.n_words] = row["count"]
    ends = best_boundaries(counts, buckets) or [longest]
    # Every bucket is numbered in shards of bounded size, then the shards are laid end to end.
    held = [int(x.sum()) for x in np.split(counts, [e + 1 for e in ends[:-1]])]
    padded, shards = F.lit(ends[-1]), F.lit(held[-1] // SHARD_ROWS + 1)
    for end, rows in zip(ends[-2::-1], held[-2::-1], strict=True):
        padded = F.when(F.col("n_words") <= end, end).otherwise(padded)
        shards = F.when(F.col("n_words") <= end, rows // SHARD_ROWS + 1).otherwise(shards)
    dealt = pieces.withColumns(
        {"padded": padded, "shard": F.pmod(F.xxhash64("doc_id", "piece", "n_words"), shards.cast("long"))}
    )
    sizes = dealt.groupBy("padded", "shard").count()
    before = F.coalesce(
        F.sum("count").over(Window.partitionBy("padded").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
    starts = sizes.select("padded", "shard", before.alias("before"))
    rank = F.row_number().over(Window.partitionBy("padded", "shard").orderBy("doc_id", "piece"))
    room = F.greatest(F.lit(1), F.col("padded"))
    return (
        dealt.withColumn("rank", rank)
        .join(starts, ["padded", "shard"])
        .withColumn("batch", F.floor((F.col("before") + F.col("rank") - 1) / F.floor(F.lit(budget) / room)))
        .select("doc_id", "piece", "first_word", "n_words", "padded", "batch", *(["text"] if with_text else []))
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's sequences with their length bucket and batch."""
    return pack(spark.read.parquet(f"{folder}/documents.parquet"))
