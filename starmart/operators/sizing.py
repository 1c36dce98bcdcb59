"""Broadcasts of tables whose size is bounded by construction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded(df: DataFrame) -> DataFrame:
    """Broadcast a side whose size is bounded by construction.

    Use only for inputs built from parameters rather than data, such as a
    calendar of the service period or the minutes of one day.
    """
    return F.broadcast(df)
