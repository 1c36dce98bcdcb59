"""A star described in Python, and operators that work on any such star.

``Star`` names the fact table, its dimensions (with key and attributes),
hierarchies (ordered attribute paths) and measures (aggregate expressions).
The operators below join only the dimensions a question names, aggregate at
the asked grain, and navigate members; nothing in them is specific to one
model.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Dimension:
    """A dimension table joined to the facts on ``fact_key`` = ``key``."""

    name: str
    table: DataFrame
    key: str
    fact_key: str
    attributes: tuple[str, ...] = ()


@dataclass(frozen=True)
class Hierarchy:
    """An ordered path of attributes of one dimension, coarsest first."""

    name: str
    dimension: str
    levels: tuple[str, ...]


@dataclass(frozen=True)
class Measure:
    """A named aggregate over fact rows."""

    name: str
    aggregate: Callable[[], Column]


@dataclass(frozen=True)
class Star:
    facts: DataFrame
    dimensions: Mapping[str, Dimension] = field(default_factory=dict)
    hierarchies: Mapping[str, Hierarchy] = field(default_factory=dict)
    measures: Mapping[str, Measure] = field(default_factory=dict)

    def dimension_of(self, attribute: str) -> Dimension | None:
        for dim in self.dimensions.values():
            if attribute in dim.attributes:
                return dim
        return None


def map_columns(df: DataFrame, mapping: Mapping[str, Column | str]) -> DataFrame:
    """Derive target columns from source columns: ``{target: expression}``."""
    return df.select(*[(F.col(e) if isinstance(e, str) else e).alias(t) for t, e in mapping.items()])


def star_join(star: Star, attributes: Sequence[str]) -> DataFrame:
    """Facts joined with only the dimensions that carry ``attributes``.

    Attributes already on the fact table need no join. Each needed dimension
    is projected to its key and the asked attributes before the join, so the
    scan reads those columns only.
    """
    facts = star.facts
    needed: dict[str, list[str]] = {}
    for a in attributes:
        if a in facts.columns:
            continue
        dim = star.dimension_of(a)
        if dim is None:
            raise KeyError(f"no dimension has attribute {a}")
        needed.setdefault(dim.name, []).append(a)
    for name, attrs in needed.items():
        dim = star.dimensions[name]
        side = dim.table.select(F.col(dim.key).alias(dim.fact_key), *attrs)
        facts = facts.join(side, dim.fact_key, "left")
    return facts


def select_measures(star: Star, by: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Aggregate the named measures at the grain ``by`` (any attributes of the star)."""
    rows = star_join(star, by)
    aggs = [star.measures[m].aggregate().alias(m) for m in measures]
    return rows.groupBy(*by).agg(*aggs) if by else rows.agg(*aggs)


def aggregate_by(star: Star, attributes: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Group by any attributes of any dimensions and compute measures."""
    return select_measures(star, attributes, measures)


def members(star: Star, hierarchy: str, level: str) -> DataFrame:
    """Every member of a level as its path from the top of the hierarchy."""
    h = star.hierarchies[hierarchy]
    path = list(h.levels[: h.levels.index(level) + 1])
    return star.dimensions[h.dimension].table.select(*path).distinct()


def member(star: Star, hierarchy: str, path: Sequence) -> Column:
    """Predicate addressing one member by its key path, e.g. ``(2024,)`` for a year."""
    h = star.hierarchies[hierarchy]
    conds = [F.col(level) == F.lit(value) for level, value in zip(h.levels, path)]
    return reduce(lambda a, b: a & b, conds, F.lit(True))


def children(star: Star, hierarchy: str, path: Sequence = ()) -> DataFrame:
    """The members one level below ``path`` (the top level for the empty path)."""
    h = star.hierarchies[hierarchy]
    level = h.levels[len(path)]
    return members(star, hierarchy, level).where(member(star, hierarchy, path))


def member_set(*sets: DataFrame) -> DataFrame:
    """Concatenate member lists in order, keeping duplicates; ``_set`` tells which list a row came from."""
    tagged = [s.withColumn("_set", F.lit(i)) for i, s in enumerate(sets)]
    return reduce(lambda a, b: a.unionByName(b), tagged)


def calculated_measure(cells: DataFrame, name: str, expr: Column) -> DataFrame:
    """A formula over aggregated measures, evaluated after aggregation."""
    return cells.withColumn(name, expr)


def non_empty(cells: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Drop members for which every listed measure is empty."""
    return cells.dropna(how="all", subset=list(measures))
