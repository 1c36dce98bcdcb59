"""Look up every word of a corpus in a table too large for one machine.

Documents are dealt into blocks of bounded size by a hash of their content. A
block asks for each of its distinct words once: the words go, in order of their
hash, to the buckets that own them. A bucket sees every word it owns from all
blocks, works out one answer for each distinct word, and sends each block its
answers in the order asked. A block then joins them back to its words by
position. A frequent word thus travels once a block however often it occurs, and
no row, word or source is gathered in one place.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm import textarrays as ta

BLOCK_BYTES = 32 << 20
ASKED = "bucket int, block int, lengths binary, words binary, counts binary"

#: Finds the words of some texts: their byte ranges, and the bounds of each text in them.
Splitter = Callable[[ta.Texts], ta.Words]


@dataclass
class Block:
    """The words of a block: `distinct` hashes in order, and for each word its place among them."""

    distinct: np.ndarray
    place: np.ndarray
    bounds: np.ndarray  # words of each document
    start: np.ndarray  # where each distinct word stands first
    end: np.ndarray
    data: bytes

    def spell(self) -> list[bytes]:
        """The distinct words."""
        return [self.data[i:j] for i, j in zip(self.start.tolist(), self.end.tolist(), strict=True)]


def slim(docs: DataFrame) -> DataFrame:
    """`doc_id` and `text` of each document, null texts as empty ones."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))


def _bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents of one block from the same batch as one compressed row."""
    options = pa.ipc.IpcWriteOptions(compression="zstd")
    for batch in batches:
        block = batch.column("block").to_numpy()
        order = np.argsort(block, kind="stable")
        blocks, start = np.unique(block[order], return_index=True)
        bundles = []
        for i, j in zip(start, [*start[1:], len(order)], strict=True):
            rows = batch.select(["doc_id", "text"]).take(pa.array(order[i:j]))
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
                writer.write_batch(rows)
            bundles.append(sink.getvalue().to_pybytes())
        yield pa.RecordBatch.from_arrays([pa.array(blocks, pa.int32()), pa.array(bundles, pa.binary())], names=["block", "bundle"])


def dealt(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> tuple[DataFrame, int]:
    """The documents in bundles (`block`, `bundle`) and the number of blocks."""
    rows = slim(docs)
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = size // block_bytes + 1
    block = F.pmod(F.xxhash64("doc_id", "text"), F.lit(n)).cast("int").alias("block")
    return rows.select(block, "doc_id", "text").mapInArrow(_bundle, "block int, bundle binary"), n


def documents(bundles: pa.Table) -> pa.Table:
    """`doc_id` and `text` of a block's documents."""
    tables = [pa.ipc.open_stream(b.as_buffer()).read_all() for b in bundles["bundle"]]
    empty = pa.table({"doc_id": pa.array([], pa.int64()), "text": pa.array([], pa.string())})
    return pa.concat_tables(tables) if tables else empty


def read_block(text: pa.ChunkedArray, split: Splitter, lower: bool = False) -> Block:
    """The words of a block's texts. Each slice is reduced to its distinct words before they are put together."""
    distinct, start, end, place, bounds, data = [], [], [], [], [np.zeros(1, np.int64)], []
    offset = known = 0
    for chunk in text.chunks if isinstance(text, pa.ChunkedArray) else [text]:
        for texts in ta.text_slices(chunk):
            w = split(texts)
            h, first, back = np.unique(ta.range_hashes(texts.data, w.start, w.end, lower), return_index=True, return_inverse=True)
            distinct.append(h)
            start.append(w.start[first] + offset)
            end.append(w.end[first] + offset)
            place.append((back + known).astype(np.int32))
            bounds.append(w.bounds[1:] + bounds[-1][-1])
            data.append(texts.data.tobytes())
            offset += len(texts.data)
            known += len(h)
    join = lambda xs, kind: np.concatenate([np.zeros(0, kind), *xs])
    h, first, back = np.unique(join(distinct, np.uint64), return_index=True, return_inverse=True)
    whole = b"".join(data)
    return Block(
        h, back.astype(np.int32)[join(place, np.int32)], np.concatenate(bounds), join(start, np.int64)[first], join(end, np.int64)[first],
        whole.lower() if lower else whole,
    )


def _edges(buckets: int) -> np.ndarray:
    """The smallest hash of each bucket; a bucket owns a range of hashes."""
    return np.array([min(i * 2**64 // buckets, 2**64 - 1) for i in range(buckets)], dtype=np.uint64)


def bucket_bounds(hashes: np.ndarray, buckets: int) -> list[tuple[int, int, int]]:
    """Each bucket that owns some of the ascending hashes, with where they begin and end."""
    cuts = [*np.searchsorted(hashes, _edges(buckets)).tolist(), len(hashes)]
    return [(k, i, j) for k, (i, j) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if j > i]


def ask(split: Splitter, buckets: int, lower: bool = False, count: Callable[[pa.Table, Block], np.ndarray] | None = None):
    """Questions of one block: one row for each bucket, with a count for each word if `count` is given."""

    def asked(bundles: pa.Table) -> pa.Table:
        docs = documents(bundles)
        block = read_block(docs["text"], split, lower)
        counts = count(docs, block) if count else np.zeros(0, np.int64)
        words = block.spell()
        rows = [
            (k, bundles["block"][0].as_py(), np.array([len(x) for x in words[i:j]], np.uint32).tobytes(), b"".join(words[i:j]),
             counts[i:j].tobytes())
            for k, i, j in bucket_bounds(block.distinct, buckets)
        ]
        kinds = [pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.binary()]
        columns = list(zip(*rows, strict=True)) or [[]] * len(kinds)
        return pa.table([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["bucket", "block", "lengths", "words", "counts"])

    return asked


def unpack(lengths: bytes, words: bytes) -> list[bytes]:
    """The words of one question."""
    ends = np.cumsum(np.frombuffer(lengths, np.uint32), dtype=np.int64).tolist()
    return [words[i:j] for i, j in zip([0, *ends], ends, strict=False)]


def distinct_words(asked: pa.Table) -> tuple[dict[bytes, int], Iterator[tuple[int, list[int], np.ndarray]]]:
    """Numbers the distinct words of a bucket; gives each question's block, word numbers and counts."""
    number: dict[bytes, int] = {}
    questions = []
    for block, lengths, words, counts in zip(*(asked[c].to_pylist() for c in ("block", "lengths", "words", "counts")), strict=True):
        at = [number.setdefault(w, len(number)) for w in unpack(lengths, words)]
        questions.append((block, at, np.frombuffer(counts, np.int64)))
    return number, iter(questions)


def in_order(answers: pa.Table, column: str) -> list[bytes]:
    """A block's answers, from the first bucket to the last."""
    return answers.sort_by("bucket")[column].to_pylist()
