"""Merges and lookups for loading dimensions and facts.

Plain Parquet tables accept neither ``MERGE`` nor ``UPDATE``, so each merge is
expressed as joins whose result is written as the table's next version.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.keys import assign_keys, max_key
from starmart.operators.sqltext import run_sql


def match_by_key(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Full outer join tagging each key as ``matched``, ``source_only`` or ``target_only``.

    Non-key columns are prefixed ``t_`` and ``s_``.
    """
    t = target.select(*keys, *[F.col(c).alias(f"t_{c}") for c in target.columns if c not in keys]).withColumn(
        "_in_target", F.lit(True)
    )
    s = source.select(*keys, *[F.col(c).alias(f"s_{c}") for c in source.columns if c not in keys]).withColumn(
        "_in_source", F.lit(True)
    )
    j = t.join(s, list(keys), "full_outer")
    status = (
        F.when(F.col("_in_target").isNotNull() & F.col("_in_source").isNotNull(), "matched")
        .when(F.col("_in_source").isNotNull(), "source_only")
        .otherwise("target_only")
    )
    return j.withColumn("status", status).drop("_in_target", "_in_source")


def missing_rows(candidates: DataFrame, existing: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``candidates`` whose key is absent from ``existing`` (``NOT EXISTS``)."""
    return candidates.join(existing.select(*keys), list(keys), "left_anti")


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    update_cols: Sequence[str],
    insert_defaults: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Type 1 merge: overwrite ``update_cols`` of matched keys, insert new keys.

    A NULL in the source overwrites the target, since the assignment is
    unconditional. Columns not listed and target-only rows are kept; nothing
    is deleted. New rows take ``insert_defaults`` for columns the source lacks.
    Source keys must be unique.
    """
    defaults = dict(insert_defaults or {})
    m = match_by_key(target, source, keys)
    out = []
    for c in target.columns:
        if c in keys:
            out.append(F.col(c))
            continue
        t_c, s_c = F.col(f"t_{c}"), F.col(f"s_{c}") if c in source.columns else None
        in_source = F.col("status") != "target_only"
        in_target = F.col("status") != "source_only"
        if c in update_cols:
            v = F.when(in_source, s_c).otherwise(t_c)
        elif s_c is not None:
            v = F.when(in_target, t_c).otherwise(s_c)
        else:
            v = F.when(in_target, t_c).otherwise(defaults.get(c, F.lit(None)))
        out.append(v.cast(target.schema[c].dataType).alias(c))
    return m.select(*out)


def ensure_member(dim: DataFrame, key: str, member: DataFrame) -> DataFrame:
    """Insert the ``member`` row(s) only when their key is absent."""
    return dim.unionByName(missing_rows(member.select(*dim.columns), dim, [key]))


def with_first_version(
    versions: DataFrame, business_key: str, effective: str = "row_effective_date"
) -> DataFrame:
    """Flag each key's earliest version, which also covers earlier dates."""
    first = F.min(effective).over(Window.partitionBy(business_key))
    return versions.withColumn("_first_version", F.col(effective) == first)


def version_covers(
    day: Column, effective: Column, expiration: Column, first_version: Column
) -> Column:
    """``effective <= day < expiration`` (open when NULL); the first version reaches back."""
    return ((effective <= day) | first_version) & (expiration.isNull() | (day < expiration))


def lookup_version(
    rows: DataFrame,
    versions: DataFrame,
    business_key: str,
    date_col: str,
    effective: str = "row_effective_date",
    expiration: str = "row_expiration_date",
) -> DataFrame:
    """As-of join: attach the version of ``business_key`` valid on ``date_col``.

    An equi-join on the business key with the validity interval as the join
    condition; each key has few versions, so the condition filters a handful
    of candidates per row. Rows without a valid version keep NULL columns.
    """
    v = with_first_version(versions, business_key, effective)
    v = v.select([F.col(c).alias(f"_v_{c}") for c in v.columns])
    cond = (F.col(business_key) == F.col(f"_v_{business_key}")) & version_covers(
        F.col(date_col), F.col(f"_v_{effective}"), F.col(f"_v_{expiration}"), F.col("_v__first_version")
    )
    joined = rows.join(v, cond, "left")
    renamed = joined.drop(f"_v_{business_key}", "_v__first_version")
    for c in versions.columns:
        if c != business_key:
            renamed = renamed.withColumnRenamed(f"_v_{c}", f"version_{c}" if c in rows.columns else c)
    return renamed


def type2_history(
    observations: DataFrame,
    business_key: str,
    tracked: Sequence[str],
    overwritten: Sequence[str],
    as_of: str = "snapshot_date",
    surrogate_key: str = "id_driver",
) -> DataFrame:
    """Type 2 history from every snapshot at once.

    ``observations`` holds one row per key and snapshot. Replaying the
    snapshots in date order opens a version at a key's first snapshot and at
    every later snapshot whose ``tracked`` values differ (NULL equals only
    NULL) from the version in force; other changes overwrite the version in
    force, so a version carries the ``overwritten`` values of its latest
    snapshot. Snapshots without the key leave it open. Versions are
    ``[row_effective_date, row_expiration_date)``, the last one open.

    The windows run per business key over that key's snapshots only; the
    shuffle by the key that the first window needs also serves the
    per-version aggregation and the second window.
    """
    key = business_key
    changed = " OR ".join(f"NOT (lag({c}) OVER w <=> {c})" for c in tracked) or "false"
    firsts = ", ".join(f"first({c}) AS {c}" for c in tracked)
    latest = f"max_by(struct({', '.join(overwritten)}), {as_of}) AS _latest"
    out = run_sql(
        observations.sparkSession,
        f"""
        SELECT {key}, {", ".join(f"_latest.{c} AS {c}" for c in overwritten)}, {", ".join(tracked)},
               row_effective_date,
               lead(row_effective_date) OVER (PARTITION BY {key} ORDER BY row_effective_date) AS row_expiration_date
        FROM (SELECT {key}, _version, min({as_of}) AS row_effective_date, {firsts}, {latest}
              FROM (SELECT *, sum(_opens) OVER (PARTITION BY {key} ORDER BY {as_of}
                                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS _version
                    FROM (SELECT *, CASE WHEN row_number() OVER w = 1 THEN 1 WHEN {changed} THEN 1 ELSE 0 END AS _opens
                          FROM {{obs}} WINDOW w AS (PARTITION BY {key} ORDER BY {as_of})))
              GROUP BY {key}, _version)
        """,
        obs=observations,
    ).withColumn("is_current", F.col("row_expiration_date").isNull())
    return assign_keys(out, surrogate_key, [business_key, "row_effective_date"], key_type="int")


def scd2_merge(
    dim: DataFrame,
    snapshot: DataFrame,
    business_key: str,
    tracked: Sequence[str],
    overwritten: Sequence[str],
    as_of: _dt.date,
    surrogate_key: str = "id_driver",
) -> DataFrame:
    """Apply one snapshot, dated ``as_of``, to a type 2 dimension.

    A key whose tracked values differ has its current row closed at
    ``as_of`` and a new current version opened; a change dated on the current
    row's own start replaces it in place. Other changes overwrite the current
    row. Keys absent from the snapshot stay open; new keys open at ``as_of``.
    Reapplying the same snapshot changes nothing. New versions get keys after
    the largest existing one. A key whose current row starts after ``as_of``
    keeps it as it is: older values can only be placed in a history rebuilt from
    all observations (``type2_history``).
    """
    day = F.lit(as_of)
    newer = dim.where(F.col("is_current") & (F.col("row_effective_date") > day)).select(business_key)
    snapshot = snapshot.join(newer, business_key, "left_anti")
    value_cols = list(overwritten) + list(tracked)
    closed = dim.where(~F.col("is_current"))
    current = dim.where(F.col("is_current"))
    m = match_by_key(current, snapshot.select(business_key, *value_cols), [business_key])
    differs = F.lit(False)
    for c in tracked:
        differs = differs | ~F.col(f"t_{c}").eqNullSafe(F.col(f"s_{c}"))
    matched = F.col("status") == "matched"
    in_place = matched & (F.col("t_row_effective_date") >= day)
    new_version = (F.col("status") == "source_only") | (matched & differs & ~in_place)

    # Current rows after the merge: kept, overwritten, replaced in place or closed.
    kept = m.where(F.col("status") != "source_only").select(
        F.col(f"t_{surrogate_key}").alias(surrogate_key),
        business_key,
        *[
            F.when(matched & (~differs | in_place), F.col(f"s_{c}")).otherwise(F.col(f"t_{c}")).alias(c)
            for c in overwritten
        ],
        *[F.when(in_place, F.col(f"s_{c}")).otherwise(F.col(f"t_{c}")).alias(c) for c in tracked],
        F.col("t_row_effective_date").alias("row_effective_date"),
        F.when(new_version, day).otherwise(F.col("t_row_expiration_date")).alias("row_expiration_date"),
    ).withColumn("is_current", F.col("row_expiration_date").isNull())

    opened = m.where(new_version).select(
        business_key,
        *[F.col(f"s_{c}").alias(c) for c in overwritten],
        *[F.col(f"s_{c}").alias(c) for c in tracked],
        day.alias("row_effective_date"),
        F.lit(None).cast("date").alias("row_expiration_date"),
        F.lit(True).alias("is_current"),
    )
    start = max_key(dim, surrogate_key)
    opened = assign_keys(opened, surrogate_key, [business_key], after=start, key_type="int")
    cols = dim.columns
    return closed.select(*cols).unionByName(kept.select(*cols)).unionByName(opened.select(*cols))
