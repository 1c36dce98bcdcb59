"""Staged delimited files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def all_text_schema(columns: Sequence[str]) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


def read_delimited(
    spark: SparkSession,
    path: str | Sequence[str],
    columns: Sequence[str],
    sep: str = ",",
    quoted: bool = False,
) -> DataFrame:
    """Read UTF-8 delimited text with one header row as all-text columns.

    With ``quoted=False`` the file is read like a bulk loader without a quote
    character: quotes are data and surplus separators stay in the last field.
    Each line is split into at most ``len(columns)`` fields; a short line
    yields NULL for the missing fields and ``_short_line`` true so callers can
    reject it. Carriage returns of CRLF files are left in the last field, as
    the loaders remove them explicitly. Empty fields stay empty text.
    """
    paths = [path] if isinstance(path, str) else list(path)
    if quoted:
        df = (
            spark.read.option("header", True)
            .option("encoding", "UTF-8")
            .option("sep", sep)
            .option("lineSep", "\n")
            .schema(all_text_schema(columns))
            .csv(paths)
        )
        return df.withColumn("_short_line", F.lit(False))
    # Whole lines: a separator that never occurs and no quote character; the
    # reader still drops the header line of every file.
    lines = (
        spark.read.option("header", True)
        .option("encoding", "UTF-8")
        .option("sep", "\x01")
        .option("quote", "")
        .option("lineSep", "\n")
        .option("nullValue", None)
        .schema(T.StructType([T.StructField("value", T.StringType(), True)]))
        .csv(paths)
    )
    parts = F.split(F.coalesce(F.col("value"), F.lit("")), _regex_literal(sep), len(columns))
    return lines.select(
        *[F.get(parts, i).alias(c) for i, c in enumerate(columns)],
        (F.size(parts) < len(columns)).alias("_short_line"),
    )


def _regex_literal(sep: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)
