"""Blocks of documents that ask for corpus-wide totals of what they hold.

A task reads its documents a block at a time, each block a few megabytes of text
and one row of a stored table. The row lists the distinct keys of the block (id
pairs, phrases) with their counts. Spark adds up the counts of equal keys over
all blocks and hands each block the totals of its own keys. However often a key
occurs, it travels once a block, so no key gathers more rows than there are
blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext

BLOCK_BYTES = 8 << 20
#: Bits of a block number that count blocks within a task.
SEQUENCE_BITS = 12


def gathered(batches: Iterator[pa.RecordBatch], limit: int = BLOCK_BYTES) -> Iterator[pa.Table]:
    """The rows in tables of at most `limit` bytes of `text`; a longer text makes a table of its own."""
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        row, before = 0, 0
        while row < len(batch):
            fits = int(np.searchsorted(ends, before + limit - size, side="right"))
            if fits <= row:
                if held:
                    yield pa.Table.from_batches(held)
                    held, size = [], 0
                    continue
                fits = row + 1
            held.append(batch.slice(row, fits - row))
            size += int(ends[fits - 1]) - before
            row, before = fits, int(ends[fits - 1])
    if held:
        yield pa.Table.from_batches(held)


def numbers() -> Iterator[int]:
    """Numbers for the blocks of the running task, which no other task draws."""
    first = TaskContext.get().partitionId() << SEQUENCE_BITS
    yield from range(first, first + (1 << SEQUENCE_BITS))
    raise ValueError(f"more than {1 << SEQUENCE_BITS} blocks in a task; read the table in more partitions")


def squeezed(values: np.ndarray) -> bytes:
    """An array as compressed bytes of 32-bit integers."""
    return pa.compress(np.ascontiguousarray(values, dtype=np.int32).tobytes(), codec="zstd", asbytes=True)


def expanded(data: bytes, size: int) -> np.ndarray:
    """The `size` integers of a squeezed array."""
    return np.frombuffer(pa.decompress(data, size * 4, codec="zstd", asbytes=True), np.int32)


def group_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of consecutive groups of whole numbers; group i is bounds[i] to bounds[i + 1] and may be empty."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[bounds[1:]] - total[bounds[:-1]]
