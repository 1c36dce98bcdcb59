"""Spark SQL statements over DataFrames.

Building a long plan from ``Column`` objects makes one round trip between
Python and the JVM per function and operator; a Spark SQL statement is sent
once and analysed in the JVM. ``run_sql`` registers the given DataFrames as
global temporary views under fresh names (visible to every session of the
application, as a streaming micro-batch runs in its own session), runs the
statement, and drops the views; the returned DataFrame keeps its analysed
plan, so it does not depend on the views afterwards.

Statements avoid common table expressions referenced more than once: such a
definition over an input with non-deterministic aggregates is kept as a
shared subplan, and combining several such statements into one plan gave
wrong rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def run_sql(spark: SparkSession, text: str, **frames: DataFrame) -> DataFrame:
    """Run ``text`` with ``{name}`` replaced by a view of ``frames[name]``."""
    views = {}
    for name, df in frames.items():
        view = f"_{name}_{uuid.uuid4().hex[:10]}"
        df.createOrReplaceGlobalTempView(view)
        views[name] = view
    try:
        for name, view in views.items():
            text = text.replace("{" + name + "}", f"global_temp.{view}")
        return spark.sql(text)
    finally:
        for view in views.values():
            spark.catalog.dropGlobalTempView(view)


def quoted(text: str) -> str:
    """A Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
