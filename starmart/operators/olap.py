"""OLAP navigation over aggregated cells.

Reports aggregate facts to a level first, then navigate the small result:
members of a level come from the dimension, so empty members appear with NULL
measures; positions, previous members, rankings and shares are windows over
the aggregated cells, never over fact rows. Windows without a partition key
run over one level of one hierarchy (months of the period, years), bounded by
the calendar rather than by the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def members(dim: DataFrame, path: Sequence[str]) -> DataFrame:
    """Every member of a level, as distinct path rows (``.Members``)."""
    return dim.select(*path).distinct()


def with_empty_members(members_df: DataFrame, cells: DataFrame, path: Sequence[str]) -> DataFrame:
    """Keep members without facts; their measures are NULL, counts included."""
    return members_df.join(cells, list(path), "left")


def item(ordered: DataFrame, index: int) -> DataFrame:
    """The member at zero-based ``position`` ``index`` (``.Item``)."""
    return ordered.where(F.col("position") == F.lit(index))


def previous_value(
    value: str | Column, order: Sequence[str], partition: Sequence[str] = ()
) -> Column:
    """The value of the preceding member in order (``.PrevMember``)."""
    v = F.col(value) if isinstance(value, str) else value
    w = Window.partitionBy(*partition).orderBy(*order) if partition else Window.orderBy(*order)
    return F.lag(v).over(w)


def ranked_first(
    cells: DataFrame,
    n: int,
    order: Sequence[Column],
    rank_col: str = "rank",
) -> DataFrame:
    """The first ``n`` cells in ``order``, numbered 1..n.

    ``orderBy`` next to ``limit`` plans as a top-k (each task keeps n rows),
    so the ranking window afterwards sees at most ``n`` rows.
    """
    top = cells.orderBy(*order).limit(n)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_count(cells: DataFrame, n: int, measure: str, path: Sequence[str]) -> DataFrame:
    """The ``n`` largest members, empty ones last, ties by path."""
    return ranked_first(cells, n, [F.col(measure).desc_nulls_last(), *[F.col(p).asc() for p in path]])


def bottom_count(cells: DataFrame, n: int, measure: str, path: Sequence[str]) -> DataFrame:
    """The ``n`` smallest members, empty ones first, ties by path."""
    return ranked_first(cells, n, [F.col(measure).asc_nulls_first(), *[F.col(p).asc() for p in path]])


def with_total(cells: DataFrame, measure: str, total_col: str = "_total") -> DataFrame:
    """Add the measure's sum over all cells, for shares.

    The cells are the members of one level, already aggregated, so the facts
    behind them are derived once and the window sees no more rows than the level has.
    """
    return cells.withColumn(total_col, F.sum(measure).over(Window.partitionBy(F.lit(1))))


def kpi_status(value: Column, previous: Column, reduction: float) -> tuple[Column, Column]:
    """Goal ``previous * (1 - reduction)`` and status 1 / 0 / -1 against it.

    Status is 1 when the value meets the goal, 0 when it is at most the
    previous value, -1 otherwise; both are NULL when either value is NULL.
    Values should be exact decimals so the comparison is exact.
    """
    factor = F.lit(1).cast("decimal(10,4)") - F.lit(str(reduction)).cast("decimal(10,4)")
    goal = previous * factor
    status = (
        F.when(value.isNull() | previous.isNull(), F.lit(None))
        .when(value <= goal, F.lit(1))
        .when(value <= previous, F.lit(0))
        .otherwise(F.lit(-1))
        .cast("int")
    )
    return F.when(value.isNotNull() & previous.isNotNull(), goal), status


def labelled_rollup(
    df: DataFrame,
    path: Sequence[str],
    aggs: Sequence[Column],
    labels: Sequence[str],
) -> DataFrame:
    """``rollup`` over a hierarchy path with a ``level`` label per row.

    ``labels`` names the grand total first, then each level down the path.
    ``grouping_id`` tells a subtotal from a NULL attribute value.
    """
    n = len(path)
    gid = F.col("_gid")
    level = F.lit(labels[0])
    for depth in range(1, n + 1):
        # Grouped by the first `depth` columns: the lower n-depth bits are set.
        mask = (1 << (n - depth)) - 1
        level = F.when(gid == F.lit(mask), F.lit(labels[depth])).otherwise(level)
    cells = df.rollup(*path).agg(*aggs, F.grouping_id(*path).alias("_gid"))
    return cells.withColumn("level", level).drop("_gid")


def cube_cells(df: DataFrame, dims: Sequence[str], aggs: Sequence[Column]) -> DataFrame:
    """All subtotals across ``dims`` with ``grouping_id`` (bit set = aggregated)."""
    return df.cube(*dims).agg(*aggs, F.grouping_id(*dims).cast("int").alias("grouping_id"))
