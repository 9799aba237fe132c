"""Partition sizing for stages whose cost is not reflected in their input size in bytes."""

from __future__ import annotations

import math
import statistics
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from basketlab.plans.staging import enable_checkpoints
from basketlab.sources.paths import ManagedFolder

# Enough for about ten million training rows. Beyond that, use one partition per 1-2 million rows.
TRAINING_PARTITIONS = 8

# Sorting or grouping this many narrow rows takes a few hundred megabytes.
ROWS_PER_TASK = 2_000_000


def compute_task_count(
    spark: SparkSession, total_work: float, work_per_task: int
) -> int:
    """Return a task count that uses every core and keeps each task within ``work_per_task``."""
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(total_work / work_per_task)
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, with a minimum of one per core."""
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(configured, spark.sparkContext.defaultParallelism)


def estimate_cache_capacity(spark: SparkSession) -> float:
    """Estimate the total storage memory of the running executors, in bytes."""
    executors = spark.sparkContext._jsc.sc().statusTracker().getExecutorInfos()
    storage_sizes = [executor.totalOnHeapStorageMemory() for executor in executors]
    # The driver is listed too, but caches nothing unless it is the only process.
    return statistics.median(storage_sizes or [0]) * max(len(storage_sizes) - 1, 1)


def repartition_by_keys(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` at full shuffle parallelism, before a step that multiplies rows.

    The count is explicit because adaptive query execution would coalesce small partitions.
    """
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), *keys)


@contextmanager
def arranged_for_learning(
    rows: DataFrame, keys: Sequence[str], partitions: int
) -> Iterator[DataFrame]:
    """Yield a checkpoint of ``rows``, partitioned and locally sorted by their unique ``keys``.

    MLlib samples by position within a partition, so a seeded fit with the same number of
    ``partitions`` is reproducible on any cluster. The checkpoint is deleted on exit.
    """
    enable_checkpoints(rows.sparkSession)
    checkpointed_df = (
        rows.repartition(partitions, *keys).sortWithinPartitions(*keys).checkpoint()
    )
    checkpoint_path = (
        checkpointed_df._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
    )
    try:
        yield checkpointed_df
    finally:
        ManagedFolder(rows.sparkSession, checkpoint_path).remove()
