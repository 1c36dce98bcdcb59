"""Storage order by several keys at once, so that a filter on any of them skips most of a table.

Parquet keeps the least and greatest value of each column per row group. Sorting
by one key makes them useful for that key only. Here each key is replaced by its
rank among quantiles of its values, and rows are ordered by the interleaved bits
of the ranks: rows stored together are then close in every key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _quantiles(df: DataFrame, keys: Sequence[str], parts: int) -> list[list]:
    """For each key the values that cut its rows into ``parts`` parts of about equal size; none for a key without values."""
    shares = F.array(*[F.lit(i / parts) for i in range(1, parts)])
    return [list(cuts or []) for cuts in df.agg(*[F.percentile_approx(k, shares) for k in keys]).first()]


def clustered(df: DataFrame, keys: Sequence[str], within: Sequence[str] = (), bits: int = 6) -> DataFrame:
    """The rows of ``df``, ordered for storage by all numeric ``keys`` alike, inside each value of ``within``.

    ``within`` names the columns by which the table will be partitioned. Each
    key is told apart into ``2 ** bits`` ranks. Nulls rank lowest. Rows that
    agree in all ranks may still be dealt to several tasks, so a frequent
    combination of keys fills no single one. ``df`` is read three times and
    should come from stored rows.
    """
    if bits * len(keys) > 63:
        raise ValueError(f"{len(keys)} keys of {bits} bits do not fit into one number")
    cuts = _quantiles(df, keys, 2**bits)
    ranked = df.withColumns(
        {f"_cuts{i}": F.lit(c) for i, c in enumerate(cuts) if c} | {f"_rank{i}": F.lit(0) for i in range(len(keys))}
    )
    # A binary search through the cuts, one step for each bit.
    for half in (2**b for b in reversed(range(bits))):
        ranked = ranked.withColumns({
            f"_rank{i}": F.expr(f"_rank{i} + IF(`{k}` > _cuts{i}[_rank{i} + {half - 1}], {half}, 0)")
            for i, k in enumerate(keys) if cuts[i]
        })
    places = [
        f"shiftleft(CAST(shiftright(_rank{i}, {b}) & 1 AS BIGINT), {b * len(keys) + i})"
        for b in range(bits) for i in range(len(keys))
    ]
    ordered = ranked.select(*df.columns, F.expr(" + ".join(places)).alias("_place"))
    return (
        ordered.repartitionByRange(*within, "_place", F.xxhash64(*df.columns))
        .sortWithinPartitions(*within, "_place")
        .drop("_place")
    )
