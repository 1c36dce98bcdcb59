"""Removal of passages that repeat across or within documents.

A paragraph is a line with at least one word. Paragraphs with the same text form
a class; classes whose minimum hashes agree in a band collide, and the exact
Jaccard similarity of their five-word shingles decides. Linked classes make one
group, of which the first paragraph stays, by doc_id and place.

A passage may also stand in the middle of different lines. Texts are therefore
cut into pieces as well, at places that depend on the words there alone: line
breaks, sentence ends and a few word pairs. The pieces inside a passage are then
the same wherever it stands, and all but the first copy of each are found.

Paragraphs and pieces go where they stand in a run of such neighbours with enough
words together, so passages are found whole and short stock phrases are left alone.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm import textarrays as ta
from starmart.llm.blocks import expanded, gathered, numbers, squeezed
from starmart.llm.graph import cut, drop_leftovers
from starmart.llm.jaccard import exact_links, families, pack_sets
from starmart.sources.warehouse import kept

THRESHOLD = 0.8
RUN_WORDS = 30
RECALL = 0.99
#: Where no line or sentence ends within `PLAIN_WORDS` words, one in so many word pairs ends a piece.
PAIRS_A_CUT, PLAIN_WORDS = 4, 12
_ENDS_SENTENCE = np.isin(np.arange(256), [*b".!?"])


def bands(threshold: float, recall: float, rows: int = 3) -> tuple[int, int]:
    """Number of bands of `rows` minimum hashes that finds a pair at the threshold with probability `recall`."""
    n = 1
    while 1 - (1 - threshold**rows) ** n < recall:
        n += 1
    return n, rows


def _paragraphs(texts: ta.Texts) -> tuple[ta.Words, np.ndarray, np.ndarray, np.ndarray]:
    """Words by line, the lines that have words, and the document and line number of each."""
    breaks = np.flatnonzero(texts.data == 0x0A) + 1
    cuts = np.unique(np.concatenate([texts.bounds, breaks]))
    w = ta.words(ta.Texts(texts.data, cuts, texts.first))
    full = np.flatnonzero(np.diff(w.bounds))
    doc = np.searchsorted(texts.bounds, cuts[full], side="right") - 1
    line = np.searchsorted(breaks, cuts[full], side="right") - np.searchsorted(breaks, texts.bounds[doc], side="right")
    # A break that ends a document opens no line of the next one.
    return w, full, doc, line


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in ta.text_slices(batch.column("text")):
            w, full, doc, line = _paragraphs(texts)
            node = ta.range_hashes(texts.data, w.start[w.bounds[full]], w.end[w.bounds[full + 1] - 1])
            place = np.arange(len(full)) - np.searchsorted(doc, doc)
            before = np.searchsorted(w.start, texts.bounds[doc])
            first, last = w.bounds[full] - before, w.bounds[full + 1] - before
            part = batch.slice(texts.first, len(texts)).select(["doc_id", "row"]).take(pa.array(doc))
            yield pa.RecordBatch.from_arrays(
                [*part.columns, *(pa.array(x) for x in (
                    line.astype(np.int32), place.astype(np.int32), np.diff(w.bounds)[full].astype(np.int32), node.view(np.int64),
                    first.astype(np.int32), last.astype(np.int32),
                ))],
                names=["doc_id", "row", "line", "place", "n_words", "node", "start", "end"],
            )


def _pieces(texts: ta.Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of each piece the hash of its words, its number of words and the text it stands in."""
    w = ta.words(texts)
    own = ta.range_hashes(texts.data, w.start, w.end)
    if not len(own):
        return own, own.astype(np.int64), own.astype(np.int64)
    breaks = np.cumsum(texts.data == 0x0A)
    opens = np.ones(len(own), dtype=bool)
    opens[1:] = _ENDS_SENTENCE[texts.data[w.end[:-1] - 1]] | (breaks[w.start[1:]] != breaks[w.end[:-1] - 1])
    opens[w.bounds[:-1][w.bounds[:-1] < len(own)]] = True
    so_far, i = np.concatenate([[0], np.cumsum(opens)]), np.arange(1, len(own))
    plain = so_far[np.minimum(i + PLAIN_WORDS, len(own))] == so_far[np.maximum(i - PLAIN_WORDS, 0)]
    opens[1:] |= plain & (ta.mix(own[:-1] * np.uint64(3) + own[1:]) % np.uint64(PAIRS_A_CUT) == 0)
    first = np.flatnonzero(opens)
    size = np.diff(first, append=len(own))
    at = np.arange(len(own)) - np.repeat(first, size)
    node = np.add.reduceat(ta.mix(own + at.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), first)
    return node, size, np.searchsorted(w.bounds, first, side="right") - 1


PIECES = "block long, doc_ids array<long>, rows array<long>, held array<int>, sizes binary, slots binary, nodes array<long>, lowest array<long>"


def _blocks_of_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pieces of a block of documents, and for each distinct one the smallest doc_id that has it."""
    kinds = {"block": pa.int64(), "doc_ids": pa.list_(pa.int64()), "rows": pa.list_(pa.int64()), "held": pa.list_(pa.int32()),
             "sizes": pa.binary(), "slots": pa.binary(), "nodes": pa.list_(pa.int64()), "lowest": pa.list_(pa.int64())}
    for block, docs in zip(numbers(), gathered(batches), strict=False):
        found = [(*_pieces(t), t.first) for t in ta.text_slices(docs["text"])]
        node, size, doc = (np.concatenate(x) for x in zip(*((n, s, d + first) for n, s, d, first in found), strict=True))
        ids = docs["doc_id"].to_numpy()
        nodes, slots = np.unique(node, return_inverse=True)
        lowest = np.full(len(nodes), np.iinfo(np.int64).max)
        np.minimum.at(lowest, slots, ids[doc])
        row = [block, ids, docs["row"].to_numpy(), np.bincount(doc, minlength=len(ids)).astype(np.int32), squeezed(size), squeezed(slots),
               nodes.view(np.int64), lowest]
        yield pa.RecordBatch.from_arrays([pa.array([x], k) for x, k in zip(row, kinds.values(), strict=True)], names=list(kinds))


def _repeated_runs(run_words: int):
    def runs(blocks: pa.Table, elsewhere: pa.Table) -> pa.Table:
        """Runs of pieces that an earlier document has, or their own document before them."""
        row = blocks.to_pylist()[0]
        held = np.array(row["held"], np.int64)
        doc = np.repeat(np.arange(len(held)), held)
        size, slot = (expanded(row[c], len(doc)).astype(np.int64) for c in ("sizes", "slots"))
        lowest, ids = np.array(row["lowest"], np.int64), np.array(row["doc_ids"], np.int64)
        lowest[elsewhere["slot"].to_numpy()] = elsewhere["first"].to_numpy()
        order = np.lexsort((slot, doc))
        again = np.zeros(len(doc), dtype=bool)
        again[order[1:]] = (slot[order[1:]] == slot[order[:-1]]) & (doc[order[1:]] == doc[order[:-1]])
        gone = again | (ids[doc] > lowest[slot])
        # A run ends with its text, and where a piece stays.
        opens = np.ones(len(doc), dtype=bool)
        opens[1:] = (doc[1:] != doc[:-1]) | (gone[1:] != gone[:-1])
        first = np.flatnonzero(opens)
        bounds = np.append(first, len(doc))
        words = np.concatenate([[0], np.cumsum(size)])
        chosen = gone[first] & (words[bounds[1:]] - words[first] >= run_words)
        of = doc[first[chosen]]
        before = words[np.concatenate([[0], np.cumsum(held)])[of]]
        return pa.table({
            "doc_id": ids[of], "row": np.array(row["rows"], np.int64)[of],
            "start": (words[first[chosen]] - before).astype(np.int32), "end": (words[bounds[1:][chosen]] - before).astype(np.int32),
        })

    return runs


def _band(n_bands: int, rows: int):
    def band(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in ta.text_slices(batch.column("text")):
                w, full, _, _ = _paragraphs(texts)
                node = ta.range_hashes(texts.data, w.start[w.bounds[full]], w.end[w.bounds[full + 1] - 1])
                values, bounds = ta.shingles(ta.range_hashes(texts.data, w.start, w.end), w.bounds)
                low = ta.minhashes(values, bounds, n_bands * rows)[full].astype(np.uint64).reshape(-1, n_bands, rows)
                key = np.zeros(low.shape[:2], dtype=np.uint64) + np.arange(n_bands, dtype=np.uint64)
                for k in range(rows):
                    key = ta.mix(key * np.uint64(0x9E3779B97F4A7C15) + low[:, :, k])
                _, once = np.unique(node, return_index=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key[once].ravel().view(np.int64)), pa.array(np.repeat(node[once], n_bands).view(np.int64))],
                    names=["bucket", "node"],
                )

    return band


def _sets_of_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shingle sets of the listed lines of each document."""
    for batch in batches:
        for row in range(len(batch)):
            lines = (batch.column("text")[row].as_py() or "").split("\n")
            wanted = batch.column("wanted")[row].values
            chosen = pa.array([lines[i] for i in wanted.field("line").to_pylist()])
            for texts in ta.text_slices(chosen):
                w = ta.words(texts)
                values, bounds = ta.shingles(ta.range_hashes(texts.data, w.start, w.end), w.bounds)
                part = wanted.slice(texts.first, len(texts))
                names = ["node", "family", "n_blocks", "block", "copies"]
                yield pa.RecordBatch.from_arrays(
                    [*(part.field(n) for n in names), pa.array(list(pack_sets(values, bounds)), pa.binary())],
                    names=[*names, "shingles"],
                )


def _long_runs(repeated: DataFrame, run_words: int) -> DataFrame:
    """`doc_id`, `row`, `start`, `end` of repeated neighbours that have enough words together."""
    run = F.col("place") - F.row_number().over(Window.partitionBy("row").orderBy("place"))
    together = F.sum("n_words").over(Window.partitionBy("row", "run"))
    return (
        repeated.distinct().withColumn("run", run).withColumn("run_words", together)
        .filter(F.col("run_words") >= run_words).select("doc_id", "row", "start", "end")
    )


def repeated_paragraphs(
    docs: DataFrame, threshold: float = THRESHOLD, run_words: int = RUN_WORDS, recall: float = RECALL
) -> DataFrame:
    """Words `start` to `end` of the paragraphs to remove, by `doc_id` and `row`, a digest of doc_id and text."""
    found = cut(docs.mapInArrow(
        _find, "doc_id long, row long, line int, place int, n_words int, node long, start int, end int"
    ))
    classes = cut(
        found.groupBy("node").agg(F.count("*").alias("copies"), F.min(F.struct("doc_id", "line", "row")).alias("first"))
    )
    near = families(docs.select("text").mapInArrow(_band(*bands(threshold, recall)), "bucket long, node long"))
    wanted = (
        near.join(classes, "node")
        .groupBy("first.row")
        .agg(F.collect_list(F.struct(F.col("first.line").alias("line"), "node", "family", "n_blocks", "block", "copies")).alias("wanted"))
    )
    sets = docs.select("row", "text").join(wanted, "row").select("text", "wanted").mapInArrow(
        _sets_of_lines, "node long, family long, n_blocks int, block int, copies long, shingles binary"
    )
    links = exact_links(sets, threshold).select("node", "component")
    grouped = classes.join(links, "node", "left").withColumn("component", F.coalesce("component", "node"))
    firsts = grouped.groupBy("component").agg(F.sum("copies").alias("members"), F.min("first").alias("kept"))
    repeated = grouped.join(firsts.filter("members > 1"), "component").select("node", "kept")
    again = found.join(repeated, "node").filter("NOT (row = kept.row AND line = kept.line)")
    return _long_runs(again.select("doc_id", "row", "place", "n_words", "start", "end"), run_words)


def repeated_pieces(docs: DataFrame, run_words: int = RUN_WORDS) -> DataFrame:
    """Like `repeated_paragraphs`, for equal pieces of texts wherever they stand."""
    none = F.lit(-(2**63))
    blocks = kept(
        docs.select(F.coalesce("doc_id", none).alias("doc_id"), "row", "text").mapInArrow(_blocks_of_pieces, PIECES), "pieces"
    )
    asked = blocks.select("block", F.posexplode(F.arrays_zip("nodes", "lowest")).alias("slot", "of")).select(
        "block", "slot", F.col("of.nodes").alias("node"), F.col("of.lowest").alias("lowest")
    )
    # A block lists each piece once, so equal pieces fill at most one row for each block.
    first = F.min("lowest").over(Window.partitionBy("node"))
    elsewhere = asked.withColumn("first", first).where("first < lowest").select("block", "slot", "first")
    slim = blocks.drop("nodes")
    gone = slim.groupBy("block").cogroup(elsewhere.groupBy("block")).applyInArrow(
        _repeated_runs(run_words), "doc_id long, row long, start int, end int"
    )
    return gone.withColumn("doc_id", F.nullif("doc_id", none))


_WORD = re.compile(rb"[^\t-\r ]+")


def _without(text: str, ranges: list[tuple[int, int]]) -> str:
    """The text without some ranges of words; a line that loses all its words goes with one of its breaks."""
    data = text.encode()
    words = [m.span() for m in _WORD.finditer(data)]
    parts, at = [], 0
    for first, last in ranges:
        start, end = words[first][0], words[last - 1][1]
        after = len(data) - len(data[end:].lstrip(b" \t"))
        before = len(data[:start].rstrip(b" \t"))
        opens, closes = before == 0 or data[before - 1 : before] == b"\n", after == len(data) or data[after : after + 1] == b"\n"
        if opens and closes:
            parts.append(data[at : before if after < len(data) else max(before - 1, at)])
            at = min(after + 1, len(data))
        else:
            parts.append(data[at:start])
            at = after
    return b"".join([*parts, data[at:]]).decode()


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without the listed ranges of words, which may overlap."""
    for batch in batches:
        texts, removed = batch.column("doc").field("text").to_pylist(), []
        for i, ranges in enumerate(batch.column("gone").to_pylist()):
            merged: list[list[int]] = []
            for start, end in sorted((r["start"], r["end"]) for r in ranges or []):
                if merged and start <= merged[-1][1]:
                    merged[-1][1] = max(end, merged[-1][1])
                else:
                    merged.append([start, end])
            if merged:
                texts[i] = _without(texts[i], merged)
            removed.append([{"start": s, "end": e} for s, e in merged])
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc"), pa.array(texts, pa.string()), pa.array(removed, kind)], names=["doc", "text", "removed"]
        )


def without_repeats(
    docs: DataFrame, threshold: float = THRESHOLD, run_words: int = RUN_WORDS, recall: float = RECALL
) -> DataFrame:
    """`doc` (the row as it came in), `text` without repeated passages, and `removed`, the ranges of words taken out.

    A null text stays null and has no paragraphs. Rows that are equal in doc_id
    and text count as one document. A null doc_id sorts before all others. Lines
    without words are neither compared nor removed. Passages inside lines that
    only documents of one doc_id share stay in each of them.
    """
    rows = docs.select(F.struct("*").alias("doc"), F.xxhash64("doc_id", "text").alias("row"))
    slim = rows.select(F.col("doc.doc_id").cast("long").alias("doc_id"), F.col("doc.text").alias("text"), "row")
    near = cut(repeated_paragraphs(slim, threshold, run_words, recall))
    drop_leftovers(docs.sparkSession)
    gone = (
        near.union(repeated_pieces(slim, run_words))
        .groupBy("row", "doc_id").agg(F.collect_set(F.struct("start", "end")).alias("gone"))
        .withColumnRenamed("doc_id", "gone_id")
    )
    matched = (rows["row"] == gone["row"]) & F.col("doc.doc_id").eqNullSafe(F.col("gone_id"))
    found = rows.join(gone, matched, "left").select("doc", "gone")
    schema = f"doc {found.schema['doc'].dataType.simpleString()}, text string, removed array<struct<start:int,end:int>>"
    return found.mapInArrow(_cut_out, schema)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its text freed of repeated passages and the ranges of words that went."""
    found = without_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select("doc.doc_id", F.size("removed").alias("n_removed"), "removed", "text")


def documents_without_repeats(docs: DataFrame, **options: float) -> DataFrame:
    """The documents with repeated passages taken out of their texts; `n_chars` follows where there is one."""
    found = without_repeats(docs, **options)
    new = {"text": F.col("text"), "n_chars": F.coalesce(F.length("text"), F.lit(0)).cast("long")}
    return found.select(*(new[c].alias(c) if c in new else F.col(f"doc.`{c}`") for c in docs.columns))
