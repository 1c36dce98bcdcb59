"""Checked embedding vectors, and matrix forms of their columns."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def usable(vectors: DataFrame) -> DataFrame:
    """`vec_id`, `vector` (doubles) of the rows that have a direction.

    Left out are null, empty and all-zero vectors, those with null, infinite or
    NaN components, and rows without vec_id.
    """
    finite = "forall(vector, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('inf')) AND exists(vector, x -> x <> 0)"
    return vectors.selectExpr("CAST(vec_id AS long) AS vec_id", "CAST(embedding AS array<double>) AS vector").filter(
        f"vec_id IS NOT NULL AND vector IS NOT NULL AND {finite}"
    )


def distinct_vectors(vectors: DataFrame, ids: int) -> DataFrame:
    """Each different vector once: `vector`, `copies`, and the smallest `ids` of its rows' vec_ids in order."""
    rank = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    least = vectors.withColumn("rank", rank).filter(F.col("rank") <= ids)
    first = least.groupBy("vector").agg(F.array_sort(F.collect_list("vec_id")).alias("vec_ids"))
    return first.join(vectors.groupBy("vector").agg(F.count("*").alias("copies")), "vector")


def matrix(column: pd.Series) -> np.ndarray:
    """Vectors of one length as the rows of a matrix."""
    return np.stack(column.to_numpy()).astype(np.float64)


def directions(x: np.ndarray) -> np.ndarray:
    """Rows scaled to length one; very large and small components are scaled first."""
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def unit(x: np.ndarray) -> np.ndarray:
    """Rows scaled to length one, in single precision."""
    return directions(x).astype(np.float32)


def cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosine of each row of `a` with the row of `b` in the same place, in double precision."""
    a, b = (m / np.abs(m).max(axis=1, keepdims=True) for m in (a, b))
    return np.einsum("ij,ij->i", a, b) / (np.sqrt(np.einsum("ij,ij->i", a, a)) * np.sqrt(np.einsum("ij,ij->i", b, b)))
