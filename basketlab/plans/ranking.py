"""Top-k and ranking helpers that add the row number as a ``position`` column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def get_top_k(df: DataFrame, order_by: Sequence[Column | str], k: int) -> DataFrame:
    """Return the top ``k`` rows. Each task keeps its local top ``k``, avoiding a global sort."""
    return add_row_numbers(df.orderBy(*order_by).limit(k), order_by)


def get_top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group.

    Spark also applies the limit before the shuffle, so a hot key shuffles only ``k`` rows per task.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= k)


def add_row_numbers(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add row numbers in a single task. Use only for small, final results."""
    return df.withColumn("position", F.row_number().over(Window.orderBy(*order_by)))
