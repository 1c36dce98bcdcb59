"""Exact repeated strings of a corpus, found with a family of sparse suffix arrays.

A string of `LENGTH` bytes that stands in two places is to be found wherever it
starts. Sorting all suffixes would cost many times the corpus, so only some are
kept, chosen by content: of `STARTS` suffixes in a row, those whose first bytes
have the least digest. Every string of `LENGTH` bytes then holds a chosen suffix,
and equal strings hold it in the same place. A chosen suffix is kept with its
surroundings, all the bytes of the strings that can hold it.

Blocks of documents are batches of new suffixes. A bucket owns a range of digests
and keeps a logarithmic family of sorted arrays: a new batch is scanned against
each array for suffixes that begin alike, then joins the family, where arrays of
like size merge. Surroundings that occur twice repeat as a whole. The few that
begin alike but differ further out are compared string by string.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import textarrays as ta
from starmart.llm.graph import cut
from starmart.llm.word_lookup import bucket_bounds, dealt, documents, in_order

LENGTH = 200
STARTS = 128
HEAD = LENGTH - STARTS + 1
BLOCK_BYTES = 12 << 20


@dataclass
class Chosen:
    """Chosen suffixes of some texts; `low` and `high` bound their surroundings in the bytes."""

    at: np.ndarray
    low: np.ndarray
    high: np.ndarray
    head: np.ndarray
    around: np.ndarray


def _sliding(values: np.ndarray, width: int, of: np.ufunc, fill: int) -> np.ndarray:
    """Least or largest of each `width` values in a row, from those starting at 0 on."""
    n = len(values) - width + 1
    padded = np.concatenate([values, np.full(-len(values) % width, fill, np.uint64)]).reshape(-1, width)
    before = of.accumulate(padded, axis=1).ravel()
    after = of.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    return of(after[:n], before[width - 1 : width - 1 + n])


def choose(texts: ta.Texts) -> Chosen:
    data, bounds = texts.data, texts.bounds
    start = np.arange(max(0, len(data) - HEAD + 1))
    none = np.zeros(0, np.int64)
    if len(start) < STARTS:
        return Chosen(none, none, none, none.astype(np.uint64), none.astype(np.uint64))
    digest = ta.range_hashes(data, start, start + HEAD)
    top = 2**64 - 1
    for end in bounds[1:-1]:  # what reaches over the end of a text is never chosen for a string inside one
        digest[max(0, end - HEAD + 1) : end] = top
    least = _sliding(digest, STARTS, np.minimum, top)
    edge = np.zeros(STARTS - 1, np.uint64)
    at = np.flatnonzero((_sliding(np.concatenate([edge, least, edge]), STARTS, np.maximum, 0) == digest) & (digest != top))
    text = np.searchsorted(bounds, at, side="right") - 1
    low, high = np.maximum(bounds[text], at - STARTS + 1), np.minimum(bounds[text + 1], at + LENGTH)
    long = high - low >= LENGTH
    at, low, high = at[long], low[long], high[long]
    around = ta.mix(ta.range_hashes(data, low, high) + (at - low).astype(np.uint64))
    # The least digests are small numbers; spread again, they suit all buckets alike.
    return Chosen(at, low, high, ta.mix(digest[at]), around)


def _choose_all(column: pa.ChunkedArray) -> tuple[Chosen, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Chosen suffixes of a block, its distinct pairs of head and surroundings in order, and the block's bytes and bounds."""
    parts, data, bounds, offset = [], [], [np.zeros(1, np.int64)], 0
    for texts in (t for chunk in column.chunks for t in ta.text_slices(chunk)):
        c = choose(texts)
        parts.append((c.at + offset, c.low + offset, c.high + offset, c.head, c.around))
        data.append(texts.data)
        bounds.append(texts.bounds[1:] + offset)
        offset += len(texts.data)
    kinds = [np.int64] * 3 + [np.uint64] * 2
    chosen = Chosen(*(np.concatenate([np.zeros(0, k), *(p[i] for p in parts)]) for i, k in enumerate(kinds)))
    order = np.lexsort((chosen.around, chosen.head))
    head, around = chosen.head[order], chosen.around[order]
    new = np.ones(len(order), dtype=bool)
    new[1:] = (head[1:] != head[:-1]) | (around[1:] != around[:-1])
    pair = np.empty(len(order), np.int64)
    pair[order] = np.cumsum(new) - 1
    return chosen, order[new], pair, np.concatenate([np.zeros(0, np.uint8), *data]), np.concatenate(bounds)


def _announce(buckets: int):
    """A block's distinct suffixes as a sorted batch for each bucket."""

    def announce(bundles: pa.Table) -> pa.Table:
        chosen, first, pair, _, _ = _choose_all(documents(bundles)["text"])
        many = (np.bincount(pair, minlength=len(first)) > 1).astype(np.uint8)
        head, around = chosen.head[first], chosen.around[first]
        rows = [(k, bundles["block"][0].as_py(), *(x[i:j].tobytes() for x in (head, around, many))) for k, i, j in bucket_bounds(head, buckets)]
        return _table(rows, "bucket int, block int, heads binary, arounds binary, many binary")

    return announce


def _table(rows: list[tuple], columns: str) -> pa.Table:
    kinds = {"int": pa.int32(), "binary": pa.binary(), "long": pa.int64(), "string": pa.string()}
    names, types = zip(*(c.split(" ") for c in columns.split(", ")), strict=True)
    values = list(zip(*rows, strict=True)) or [()] * len(names)
    return pa.table([pa.array(v, kinds[t]) for v, t in zip(values, types, strict=True)], names=list(names))


class SuffixFamily:
    """Sorted arrays of suffixes in sizes that grow geometrically.

    For every suffix added, `copies` counts others with equal surroundings and
    `differs` tells whether one begins alike in different surroundings.
    """

    def __init__(self, size: int) -> None:
        self.levels: list[tuple[np.ndarray, ...]] = []
        self.copies = np.zeros(size, np.int64)
        self.differs = np.zeros(size, dtype=bool)

    def _scan(self, own: tuple[np.ndarray, ...], other: tuple[np.ndarray, ...]) -> None:
        """Note for the suffixes of one array what the other one has."""
        (head, number, both, same_number), (heads, _, boths, _) = own, other
        equal = np.zeros(len(self.copies), np.int64)
        equal[same_number] = np.searchsorted(boths, both, "right") - np.searchsorted(boths, both, "left")
        alike = np.searchsorted(heads, head, "right") - np.searchsorted(heads, head, "left")
        self.copies[number] += equal[number]
        self.differs[number] |= alike > equal[number]

    def add(self, head: np.ndarray, around: np.ndarray, number: np.ndarray) -> None:
        both = ta.mix(head ^ ta.mix(around))
        order = np.argsort(both)
        batch = (head, number, both[order], number[order])
        self._scan(batch, batch)
        self.copies[number] -= 1
        for level in self.levels:
            self._scan(batch, level)
            self._scan(level, batch)
        self.levels.append(batch)
        while len(self.levels) > 1 and len(self.levels[-2][0]) <= 2 * len(self.levels[-1][0]):
            a, b = self.levels.pop(), self.levels.pop()
            merged = []
            for k in (0, 2):
                values = np.concatenate([b[k], a[k]])
                order = np.argsort(values, kind="stable")
                merged += [values[order], np.concatenate([b[k + 1], a[k + 1]])[order]]
            self.levels.append(tuple(merged))


#: What a bucket says of a suffix: only here; repeated as a whole; and whether to show its surroundings.
ALONE, REPEATED, SHOW = 0, 1, 2


def _judge(asked: pa.Table) -> pa.Table:
    asked = asked.sort_by("block")
    batches = [
        (block, *(np.frombuffer(x, kind) for x, kind in zip(row, (np.uint64, np.uint64, np.uint8), strict=True)))
        for block, *row in zip(*(asked[c].to_pylist() for c in ("block", "heads", "arounds", "many")), strict=True)
    ]
    ends = np.cumsum([len(b[1]) for b in batches])
    family = SuffixFamily(ends[-1])
    shown: set[int] = set()
    for (_, head, around, _), end in zip(batches, ends, strict=True):
        family.add(head, around, np.arange(end - len(head), end))
    rows = []
    for (block, head, around, many), end in zip(batches, ends, strict=True):
        part = slice(end - len(head), end)
        said = np.where((family.copies[part] > 0) | (many > 0), REPEATED, ALONE)
        for i in np.flatnonzero(family.differs[part]):
            # One block shows what several have.
            if family.copies[part][i] == 0 or (int(head[i]), int(around[i])) not in shown:
                said[i] += SHOW
                shown.add((int(head[i]), int(around[i])))
        rows.append((block, asked["bucket"][0].as_py(), said.astype(np.uint8).tobytes()))
    return _table(rows, "block int, bucket int, said binary")


def _show(buckets: int):
    """Surroundings that begin like others, as text."""

    def show(bundles: pa.Table, answers: pa.Table) -> pa.Table:
        chosen, first, _, data, _ = _choose_all(documents(bundles)["text"])
        said = np.frombuffer(b"".join(in_order(answers, "said")), np.uint8)
        first = first[said >= SHOW]
        rows = []
        for k, i, j in bucket_bounds(chosen.head[first], buckets):
            own = first[i:j]
            low, high = chosen.low[own], chosen.high[own]
            texts = b"".join(data[a:b].tobytes() for a, b in zip(low, high, strict=True))
            left, size = (x.astype(np.uint16).tobytes() for x in (chosen.at[own] - low, high - low))
            rows.append((k, bundles["block"][0].as_py(), chosen.head[own].tobytes(), left, size, texts))
        return _table(rows, "bucket int, block int, heads binary, lefts binary, sizes binary, texts binary")

    return show


def _compare(asked: pa.Table) -> pa.Table:
    """For each surroundings shown, which of its strings of `LENGTH` bytes stand in others too, as one bit a start."""
    join = lambda c, kind: np.frombuffer(b"".join(asked[c].to_pylist()), kind)
    head, left, size = join("heads", np.uint64), join("lefts", np.uint16).astype(np.int64), join("sizes", np.uint16).astype(np.int64)
    end = np.cumsum(size)
    data = join("texts", np.uint8)
    starts = size - LENGTH + 1
    order, found = np.argsort(head, kind="stable"), np.zeros((len(head), STARTS), dtype=np.uint8)
    cuts = np.flatnonzero(np.diff(head[order], prepend=head[order][:1] + np.uint64(1)))
    # Groups of equal heads are taken a few megabytes of strings at a time.
    step = np.searchsorted(np.cumsum(starts[order])[np.append(cuts[1:], len(order)) - 1], np.arange(0, starts.sum() + 1, 1 << 18))
    for a, b in zip(np.unique(step), [*np.unique(step)[1:], len(cuts)], strict=True):
        own = order[cuts[a] : cuts[b] if b < len(cuts) else len(order)] if a < len(cuts) else order[:0]
        if not len(own):
            continue
        n = starts[own]
        who = np.repeat(np.arange(len(own)), n)
        k = np.arange(len(who)) - np.repeat(np.cumsum(n) - n, n)
        # The group's surroundings side by side, so that no more than these are digested.
        begin = np.cumsum(size[own]) - size[own]
        texts = data[np.arange(size[own].sum()) + np.repeat((end - size)[own] - begin, size[own])]
        at = begin[who] + k
        place = STARTS - 1 - (left[own][who] - k)  # start of the string as seen from the suffix
        value = ta.range_hashes(texts, at, at + LENGTH) ^ ta.mix(head[own][who] + place.astype(np.uint64))
        _, back, count = np.unique(value, return_inverse=True, return_counts=True)
        found[own[who], place] = count[back] > 1
    rows, i = [], 0
    for block, heads in zip(asked["block"].to_pylist(), asked["heads"].to_pylist(), strict=True):
        j = i + len(heads) // 8
        rows.append((block, asked["bucket"][0].as_py(), np.packbits(found[i:j], axis=1).tobytes()))
        i = j
    return _table(rows, "block int, bucket int, bits binary")


def _remove(bundles: pa.Table, answers: pa.Table) -> pa.Table:
    """Documents without the bytes that a repeated string covers."""
    docs = documents(bundles)
    chosen, _, pair, data, bounds = _choose_all(docs["text"])
    said = np.frombuffer(b"".join(in_order(answers.filter(pc.is_valid(answers["said"])), "said")), np.uint8)
    bits = b"".join(in_order(answers.filter(pc.is_valid(answers["bits"])), "bits"))
    partly = np.zeros((len(said), STARTS), dtype=bool)
    partly[said >= SHOW] = np.unpackbits(np.frombuffer(bits, np.uint8)).reshape(-1, STARTS).astype(bool)
    step = np.zeros(len(data) + 1, dtype=np.int16)  # a place has at most a few hundred
    whole = (said[pair] & REPEATED) > 0
    np.add.at(step, chosen.low[whole], 1)
    np.add.at(step, chosen.high[whole], -1)
    some = np.flatnonzero(~whole & (said[pair] >= SHOW))
    i, place = np.nonzero(partly[pair[some]])
    start = chosen.at[some][i] - (STARTS - 1) + place
    np.add.at(step, start, 1)
    np.add.at(step, start + LENGTH, -1)
    rows, covers = [], 0
    for doc_id, a, b in zip(docs["doc_id"].to_pylist(), bounds[:-1], bounds[1:], strict=True):
        depth = np.cumsum(step[a:b], dtype=np.int32) + covers
        covers = int(depth[-1]) if b > a else covers
        own = depth > 0
        spans = int((own[1:] & ~own[:-1]).sum() + own[:1].sum())
        rows.append((doc_id, int(b - a), int(own.sum()), spans, data[a:b][~own].tobytes()))
    return _table(rows, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def without_repeated_strings(docs: DataFrame) -> DataFrame:
    """Every document's bytes without those covered by a string of `LENGTH` bytes that starts anywhere else too.

    Returns `doc_id`, `n_bytes`, `n_removed`, `n_spans` (runs removed) and `kept`
    (the bytes that stay, which may cut a character). A string counts as repeated
    within one document too, and its copies may overlap. All copies go. Null texts
    are empty, shorter texts keep all their bytes, repeated rows are copies of each
    other, and a null doc_id stays null.
    """
    keyed, blocks = dealt(docs, BLOCK_BYTES)
    said = cut(
        keyed.groupBy("block").applyInArrow(_announce(blocks), "bucket int, block int, heads binary, arounds binary, many binary")
        .groupBy("bucket").applyInArrow(_judge, "block int, bucket int, said binary")
    )
    shown = keyed.groupBy("block").cogroup(said.groupBy("block")).applyInArrow(
        _show(blocks), "bucket int, block int, heads binary, lefts binary, sizes binary, texts binary"
    )
    bits = shown.groupBy("bucket").applyInArrow(_compare, "block int, bucket int, bits binary")
    answers = said.withColumn("bits", F.lit(None).cast("binary")).unionByName(bits.withColumn("said", F.lit(None).cast("binary")))
    return keyed.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        _remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )


def removal_digests(spark: SparkSession, folder: str) -> DataFrame:
    """For every document how much a repeated string covers, and a digest of what is left."""
    found = without_repeated_strings(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
