"""Parquet tables hash-bucketed by one key, so that lookups can prune unrelated buckets.

Each bucket is a subfolder such as ``user_id_of_16=3``. The name encodes the key and bucket count,
so tables written with different settings can be read together.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlab.sources.paths import StoragePath

# Aim for a few hundred megabytes per bucket in the largest table.
BUCKETS_SETTING = "spark.basketlab.buckets"
DEFAULT_BUCKETS = 16

_BUCKET_FOLDER_PATTERN = re.compile(r"(?P<key>\w+)_of_(?P<count>\d+)=(?P<number>\d+)")


def write_bucketed(df: DataFrame, path: str, key: str, mode: str = "error") -> None:
    """Write ``df`` bucketed and sorted by the integer ``key``. Large buckets span multiple files."""
    spark = df.sparkSession
    num_buckets = int(spark.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS)))
    bucket_column = f"{key}_of_{num_buckets}"
    bucketed_df = df.withColumn(
        bucket_column, _compute_bucket_id(key, num_buckets)
    ).hint("rebalance", bucket_column)
    bucketed_df.sortWithinPartitions(bucket_column, key).write.partitionBy(
        bucket_column
    ).option("partitionOverwriteMode", "static").parquet(path, mode)
    if list_data_folders(spark, path) == [path]:
        # An empty DataFrame produces no buckets, so write an empty file to preserve the schema.
        df.limit(0).write.parquet(path, "append")


def list_data_folders(
    spark: SparkSession, path: str, key_filter: KeyFilter | None = None
) -> list[str]:
    """List the bucket folders that may match ``key_filter``, or ``[path]`` if not bucketed."""
    bucket_matches = list(
        filter(
            None,
            map(_BUCKET_FOLDER_PATTERN.fullmatch, StoragePath(spark, path).children()),
        )
    )
    if not bucket_matches:
        return [path]
    return [
        f"{path}/{match[0]}"
        for match in bucket_matches
        if key_filter is None
        or key_filter.touches(match["key"], *map(int, match.groups()[1:]))
    ]


class KeyFilter:
    """Restricts a read to the keys in ``keys_df``, which should be materialized."""

    def __init__(self, keys_df: DataFrame, keys: Sequence[str]) -> None:
        self._rows = keys_df.select(*keys)
        self._touched: dict[tuple[str, int], set[int]] = {}

    def touches(self, key: str, num_buckets: int, bucket_id: int) -> bool:
        """Return whether the given bucket may contain any of the filter's keys."""
        if key not in self._rows.columns:
            return True
        if (key, num_buckets) not in self._touched:
            bucket_id_rows = (
                self._rows.select(_compute_bucket_id(key, num_buckets))
                .distinct()
                .collect()
            )
            self._touched[key, num_buckets] = {row[0] for row in bucket_id_rows}
        return bucket_id in self._touched[key, num_buckets]

    def select_from(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` that match the filter's keys."""
        return df.join(self._rows, self._rows.columns, "left_semi").select(df.columns)


class BucketFilter(KeyFilter):
    """Prunes buckets by key but leaves row-level filtering to the caller."""

    def select_from(self, df: DataFrame) -> DataFrame:
        """Return ``df`` unchanged."""
        return df


def _compute_bucket_id(key: str, num_buckets: int) -> Column:
    return F.pmod(F.xxhash64(F.col(key).cast("long")), F.lit(num_buckets))
