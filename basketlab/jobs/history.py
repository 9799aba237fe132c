"""Update the user-product history incrementally, without reprocessing old order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from basketlab.operators.features import (
    LAST_ORDER_NUMBER_COL,
    REORDER_COUNT_COL,
    user_product_history,
)
from basketlab.plans.joins import can_broadcast, union_all
from basketlab.plans.sieve import build_bloom_filter_from_table
from basketlab.plans.sizing import repartition_by_keys
from basketlab.plans.staging import materialize, scratch_scope
from basketlab.schemas import PAIR_KEYS, USER_PRODUCT_HISTORY
from basketlab.sources.batch_tables import KeyedTable
from basketlab.sources.buckets import BucketFilter, KeyFilter
from basketlab.sources.feature_store import has_export, read_export

_UNCHANGED = "kept"
_STORED_HISTORY_SCHEMA = StructType(
    [*USER_PRODUCT_HISTORY, StructField("change", StringType())]
)


class IncrementalHistoryTable:
    """User-product history table maintained by upserting batches of new order lines.

    ``folder`` may point to a feature store's history. The export there is then used as the base
    snapshot, and merged batches are immediately visible to training and scoring. Each batch reads
    only the buckets that contain its users.

    The ``change`` column records the last operation on each pair: 'inserted' or 'updated', or
    'kept' if the pair is unchanged since the base snapshot.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._folder = folder
        self._table = KeyedTable(
            spark, folder, _STORED_HISTORY_SCHEMA, PAIR_KEYS, bucket_key="user_id"
        )

    def start_from(self, history: DataFrame) -> None:
        """Initialize the table from a full history snapshot. No-op if already initialized."""
        self._table.initialize(history.withColumn("change", F.lit(_UNCHANGED)))

    def merge(self, lines: DataFrame, orders: DataFrame, batch_name: str) -> bool:
        """Upsert only the pairs in ``lines``. Return False if the batch was already merged."""
        if self._table.has(batch_name):
            return False
        spark = self._table.spark
        with scratch_scope(spark):
            updates = materialize(user_product_history(lines, orders), spark)
            return self._table.upsert(self._added_to_stored(updates), batch_name)

    def read(self, key_filter: KeyFilter | None = None) -> DataFrame:
        """Return the current history, optionally filtered by key. Equivalent to a full rebuild."""
        spark = self._table.spark
        if not has_export(spark, self._folder):
            return self._table.read(key_filter)
        snapshot = read_export(spark, self._folder, USER_PRODUCT_HISTORY, key_filter)
        snapshot = snapshot.select(
            *USER_PRODUCT_HISTORY.names, F.lit(_UNCHANGED).alias("change")
        )
        return self._table.laid_over(snapshot, key_filter)

    def _added_to_stored(self, updates: DataFrame) -> DataFrame:
        """Return cumulative totals for the pairs in ``updates``, including their existing rows.

        Small batches broadcast their keys to filter the existing rows at the scan. Large batches
        use one shuffle by user, with a Bloom filter to drop non-matching existing rows beforehand.
        """
        is_small = can_broadcast(updates.select(PAIR_KEYS))
        key_filter = (KeyFilter if is_small else BucketFilter)(updates, PAIR_KEYS)
        existing = self.read(key_filter).drop("change")
        if not is_small:
            existing = existing.filter(
                build_bloom_filter_from_table(
                    updates, [F.col(key).cast("long") for key in PAIR_KEYS]
                )
            )
        dfs = [
            updates.withColumn("is_new", F.lit(True)),
            existing.withColumn("is_new", F.lit(False)),
        ]
        return (
            union_all(
                df if is_small else repartition_by_keys(df, "user_id") for df in dfs
            )
            .groupBy(*PAIR_KEYS)
            .agg(
                F.sum(REORDER_COUNT_COL).alias(REORDER_COUNT_COL),
                F.max(LAST_ORDER_NUMBER_COL).alias(LAST_ORDER_NUMBER_COL),
                F.when(F.bool_and("is_new"), "inserted")
                .otherwise("updated")
                .alias("change"),
                F.bool_or("is_new").alias("in_batch"),
            )
            .filter("in_batch")
            .drop("in_batch")
        )
