"""Many-to-one joins that handle skewed join keys."""

from __future__ import annotations

import math
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlab.plans.sizing import ROWS_PER_TASK, get_shuffle_partitions
from basketlab.plans.staging import materialize

MAX_BROADCAST_ROWS = 500_000
KEY_SAMPLE_RATE = 0.002

_MIN_HOT_KEY_ROWS = 10 / KEY_SAMPLE_RATE


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | list[str],
    how: str = "inner",
    key_counts: DataFrame | None = None,
    gather_by: str | None = None,
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` table that has one row per integer join key.

    Right and full outer joins are not supported.

    Unless the lookup is small enough for Spark to broadcast, the join keys are sampled to detect
    hot keys that would fill a task on their own. Rows with hot keys use a broadcast join against
    just those keys, and only the remaining rows are shuffled. Adaptive query execution (AQE) can
    miss this skew because it measures compressed bytes, and similar rows compress well. For the
    same reason, the partition count of a large join is derived from row counts.

    ``gather_by`` names an integer lookup column by which the result of an inner join will be
    grouped next. Shuffling by the join key spreads those groups across partitions, so partial
    aggregation fills task memory without reducing the next shuffle. A large result is therefore
    repartitioned by that column right after the join, unless the column has hot values itself.

    Sampling costs an extra scan of the keys. To avoid it, pass ``key_counts``: the keys with their
    exact or estimated ``line_count``, plus the ``gather_by`` column if available. These counts
    affect only the plan, never the result.
    """
    if can_broadcast(lookup):
        return rows.join(lookup, on, how)
    keys = [on] if isinstance(on, str) else on
    if key_counts is None:
        sampled_counts = estimate_key_counts(rows, *keys)
        key_counts = materialize(sampled_counts) if gather_by else sampled_counts
    row_count, hot_key_hashes = _estimate_size_and_hot_keys(key_counts, keys)
    is_large = row_count > ROWS_PER_TASK
    min_partitions = (
        math.ceil((row_count + lookup.count()) / ROWS_PER_TASK) if is_large else 0
    )
    # Join sides with fewer partitions than the session's shuffle setting may be shuffled again.
    num_partitions = max(min_partitions, get_shuffle_partitions(rows.sparkSession))

    def shuffle_join(probe_df: DataFrame) -> DataFrame:
        if not is_large:
            return probe_df.join(lookup, on, how)
        # Each task hashes only its even share of the lookup and streams the probe side unsorted.
        build_df = lookup.repartition(num_partitions, *keys).hint("shuffle_hash")
        return probe_df.repartition(num_partitions, *keys).join(build_df, on, how)

    if hot_key_hashes:
        is_hot = _hash_keys(keys).isin(hot_key_hashes)
        hot_joined_df = rows.filter(is_hot).join(
            F.broadcast(lookup.filter(is_hot)), on, how
        )
        return shuffle_join(rows.filter(~is_hot)).unionByName(hot_joined_df)
    if gather_by and is_large:
        group_counts = key_counts
        if gather_by not in group_counts.columns:
            group_counts = group_counts.select(*keys, "line_count").join(
                lookup.select(*keys, gather_by), keys
            )
        _, hot_group_hashes = _estimate_size_and_hot_keys(group_counts, [gather_by])
        if not hot_group_hashes:
            return shuffle_join(rows).repartition(num_partitions, gather_by)
    return shuffle_join(rows)


def estimate_key_counts(rows: DataFrame, *keys: str) -> DataFrame:
    """Return the keys of a small row sample, with the inverse sampling rate as ``line_count``."""
    sample_weight = F.lit(1 / KEY_SAMPLE_RATE).alias("line_count")
    return rows.sample(KEY_SAMPLE_RATE, seed=0).select(*keys, sample_weight)


def join_summary(
    rows: DataFrame,
    summary: DataFrame,
    on: str | list[str],
    how: str = "inner",
    counted_rows: int | None = None,
) -> DataFrame:
    """Join ``rows`` to a narrow table that was just aggregated by the join key.

    Use this when ``rows`` is not worth sampling. Adaptive query execution splits a skewed partition
    only if both join sides come directly from a shuffle. A fresh aggregate would be joined on its
    existing partitioning, so it is rebalanced first. If ``counted_rows``, the row count of
    ``summary``, is given and at most ``MAX_BROADCAST_ROWS``, the summary is broadcast instead.
    """
    if counted_rows is not None and counted_rows <= MAX_BROADCAST_ROWS:
        return rows.join(F.broadcast(summary), on, how)
    return rows.join(summary.hint("rebalance"), on, how)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def can_broadcast(df: DataFrame) -> bool:
    """Return whether the ``explain("cost")`` size estimate is within the broadcast threshold."""
    size_in_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return size_in_bytes <= sql_conf.autoBroadcastJoinThreshold()


def _hash_keys(keys: Iterable[str]) -> Column:
    return F.xxhash64(*[F.col(key).cast("long") for key in keys])


def _estimate_size_and_hot_keys(
    key_counts: DataFrame, keys: Iterable[str]
) -> tuple[float, list[int]]:
    """Return the estimated row count and the hashes of the hot keys.

    A hot key has at least half the rows of an average shuffle partition.
    """
    max_hot_keys = 2 * get_shuffle_partitions(key_counts.sparkSession)
    hashed_keys = key_counts.select(_hash_keys(keys).alias("value"), "line_count")
    counts = hashed_keys.rollup("value").agg(F.sum("line_count").alias("count"))
    candidates = counts.filter(F.col("count") >= _MIN_HOT_KEY_ROWS).orderBy(
        F.desc("count")
    )
    counts_by_hash = dict(candidates.take(max_hot_keys + 1))
    total = counts_by_hash.pop(None, 0)
    return total, [
        key_hash
        for key_hash, count in counts_by_hash.items()
        if count * max_hot_keys >= total
    ]
