"""Running totals over groups too large for a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlab.functions.numeric import zero_if_null
from basketlab.plans.staging import materialize


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Replace each of ``value_cols`` with its running total per group, including the current row.

    The group ``keys`` must be non-null and, together with ``order_by``, uniquely identify a row.

    A plain window would send an entire group to one task. Instead, the rows are range-partitioned
    into slices of roughly equal size, regardless of group size. The window runs within each slice,
    and one offset row per slice boundary adds the group's totals from the preceding slices. Range
    boundaries are sampled, so the partitioned rows are materialized to keep them stable.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "slice", F.spark_partition_id()
        )
    )
    preceding_slices = (
        Window.partitionBy(*keys)
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        partitioned_df.groupBy(*keys, "slice")
        .agg(*[F.sum(name).alias(name) for name in value_cols])
        .select(
            *keys,
            "slice",
            F.count("*").over(preceding_slices).alias("slices_before"),
            F.struct(
                [F.sum(name).over(preceding_slices).alias(name) for name in value_cols]
            ).alias("carried"),
        )
        .filter(F.col("slices_before") > 0)
    )
    running_window = (
        Window.partitionBy(*keys, "slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        name: zero_if_null(F.col("carried")[name])
        + zero_if_null(F.sum(name).over(running_window))
        for name in value_cols
    }
    return (
        partitioned_df.join(offsets_df, [*keys, "slice"], "left")
        .withColumns(running_totals)
        .select(df.columns)
    )
