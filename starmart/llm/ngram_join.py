"""Similarity join of documents on five-word shingles.

Two documents are linked when the Jaccard similarity of their sets of shingles
reaches a threshold. Documents with the same text form a class, and only one of
each class is compared. The search is a MinHash LSH forest: a signature is cut
into trees, each of them a sorted trie over a run of minimum hashes, and
documents that share a prefix in some tree are candidates. Prefixes start at the
full depth and are shortened until pairs at the threshold meet with the wanted
probability. Every candidate pair is then verified on the exact sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import textarrays as ta
from starmart.llm.graph import cut
from starmart.llm.jaccard import exact_links, families, pack_sets

THRESHOLD = 0.8
TREES = 24
DEPTH = 8
RECALL = 0.999


def prefix_length(threshold: float, trees: int, depth: int, recall: float) -> int:
    """Longest shared prefix that still finds a pair at the threshold with probability `recall`."""
    while depth > 1 and 1 - (1 - threshold**depth) ** trees < recall:
        depth -= 1
    return depth


def _sign(trees: int, length: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in ta.text_slices(batch.column("text")):
                w = ta.words(texts)
                values, bounds = ta.shingles(ta.range_hashes(texts.data, w.start, w.end), w.bounds)
                low = ta.minhashes(values, bounds, trees * length).astype(np.uint64).reshape(len(texts), trees, length)
                prefix = np.full((len(texts), trees), 0, dtype=np.uint64) + np.arange(trees, dtype=np.uint64)
                for k in range(length):
                    prefix = ta.mix(prefix * np.uint64(0x9E3779B97F4A7C15) + low[:, :, k])
                prefix[np.diff(bounds) == 0] = 0
                lists = pa.ListArray.from_arrays(
                    np.arange(0, trees * len(texts) + 1, trees, dtype=np.int32), prefix.view(np.int64).ravel()
                )
                part = batch.slice(texts.first, len(texts))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("same"), pa.array(np.diff(bounds) > 0), lists],
                    names=["doc_id", "same", "has_words", "prefixes"],
                )

    return sign


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in ta.text_slices(batch.column("text")):
            w = ta.words(texts)
            values, bounds = ta.shingles(ta.range_hashes(texts.data, w.start, w.end), w.bounds)
            part = batch.slice(texts.first, len(texts)).drop_columns(["text"])
            yield part.append_column("shingles", pa.array(list(pack_sets(values, bounds)), pa.binary()))


def similar_documents(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    trees: int = TREES,
    depth: int = DEPTH,
    recall: float = RECALL,
) -> DataFrame:
    """Classes of equal texts, links between similar documents, and the groups that links form.

    `docs` has `doc_id` and `text`; other columns are ignored. One row per input
    row comes back: `doc_id`, `class_id` (smallest doc_id with the same text),
    `n_links` (other documents with a similarity of at least `threshold`, equal
    texts included), `group_id` (smallest class_id reachable through links) and
    `same` (a digest of the text, by which rows with one doc_id are told apart).

    A null text equals an empty one. Texts without words have no shingles; they
    are linked to equal texts only. Texts of fewer than five words have one
    shingle made of all of them. Repeated rows count as documents of their own.
    A null doc_id stays null and never names a class unless all its members are
    null. An empty table gives an empty result.
    """
    length = prefix_length(threshold, trees, depth, recall)
    source = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce("text", F.lit("")).alias("text"),
    ).withColumn("same", F.unhex(F.md5("text")))
    signed = cut(
        source.mapInArrow(_sign(trees, length), "doc_id long, same binary, has_words boolean, prefixes array<long>")
    )
    classes = cut(
        signed.groupBy("same")
        .agg(F.min("doc_id").alias("class_id"), F.count("*").alias("copies"), F.first("has_words").alias("has_words"),
             F.first("prefixes").alias("prefixes"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    candidates = families(classes.filter("has_words").select("node", F.explode("prefixes").alias("bucket")))
    wanted = candidates.join(classes.select("node", "same", "class_id", "copies"), "node")
    texts = source.join(wanted, "same").filter(F.col("doc_id").eqNullSafe(F.col("class_id")))
    sets = texts.select("node", "family", "n_blocks", "block", "copies", "text").mapInArrow(
        _shingle_sets, "node long, family long, n_blocks int, block int, copies long, shingles binary"
    )
    links = cut(exact_links(sets, threshold))
    least = (
        links.join(classes.select("node", "class_id"), "node")
        .groupBy("component").agg(F.min("class_id").alias("group_id"))
    )
    linked = links.join(least, "component").select("node", "n_links", "group_id")
    of_class = classes.join(linked, "node", "left").select(
        "same", "class_id",
        (F.col("copies") - 1 + F.coalesce("n_links", F.lit(0))).alias("n_links"),
        F.coalesce("group_id", "class_id").alias("group_id"),
    )
    return signed.select("doc_id", "same").join(of_class, "same").select(
        "doc_id", "class_id", "n_links", "group_id", "same"
    )


def similar_document_links(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its class of equal texts, its number of similar documents and its group."""
    return similar_documents(spark.read.parquet(f"{folder}/documents.parquet")).drop("same")


def one_of_each_group(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents without all but one of each group of similar ones, columns unchanged.

    The document with the smallest doc_id of a group stays. Of repeated rows one stays.
    """
    found = similar_documents(docs, threshold)
    kept = found.filter(F.col("doc_id").eqNullSafe(F.col("group_id"))).select("same", F.col("doc_id").alias("kept"))
    rows = docs.select(
        F.struct("*").alias("doc"),
        F.unhex(F.md5(F.coalesce("text", F.lit("")))).alias("same"),
    )
    return (
        rows.join(kept.distinct(), "same")
        .filter(F.col("doc.doc_id").eqNullSafe(F.col("kept")))
        .dropDuplicates(["same", "kept"])
        .select("doc.*")
    )
