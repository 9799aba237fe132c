"""Exact medians per group, for groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlab.plans.joins import join_summary
from basketlab.plans.ordered import with_running_totals

MAX_COUNTERS = 100_000


def aggregate_with_median(
    df: DataFrame,
    key: str,
    value_col: str,
    output_col: str,
    *aggregates: Column,
    weight: str | None = None,
    max_counters: int = MAX_COUNTERS,
) -> DataFrame:
    """Aggregate ``df`` by ``key`` and add the exact median of ``value_col`` as ``output_col``.

    ``weight`` optionally names a frequency column; by default each row counts once.

    Spark's median keeps one counter per distinct value and merges them before the shuffle, so hot
    keys are cheap as long as the column has low cardinality, such as whole days. The cardinality is
    checked with a scan of the column; above ``max_counters``, distributed ranking is used instead.
    """
    frequency = F.col(weight) if weight else F.lit(1)
    grouped = df.groupBy(key)
    if df.select(value_col).distinct().count() <= max_counters:
        return grouped.agg(
            *aggregates, F.percentile(value_col, 0.5, frequency).alias(output_col)
        )
    return grouped.agg(*aggregates).join(
        _compute_medians_by_rank(df, key, value_col, frequency, output_col), key, "left"
    )


def _compute_medians_by_rank(
    df: DataFrame, key: str, value_col: str, frequency: Column, output_col: str
) -> DataFrame:
    non_null_df = df.filter(F.col(value_col).isNotNull())
    group_sizes = non_null_df.groupBy(key).agg(F.sum(frequency).alias("size"))
    value_counts = non_null_df.groupBy(key, value_col).agg(
        F.sum(frequency).alias("here"), F.sum(frequency).alias("up_to")
    )
    count_at_or_below = F.col("up_to")
    count_below = F.col("up_to") - F.col("here")
    return (
        join_summary(
            with_running_totals(value_counts, [key], [value_col], ["up_to"]),
            group_sizes,
            key,
        )
        .filter(F.col("size").between(2 * count_below, 2 * count_at_or_below))
        .groupBy(key)
        .agg(F.avg(value_col).alias(output_col))
    )
