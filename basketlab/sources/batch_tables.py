"""Parquet tables updated in atomic, named batches, used as sinks for merges and streams.

Each batch is written to a new folder, a *segment*, and committed by a marker file. An interrupted
write therefore leaves the table unchanged, replayed batches are deduplicated by name, and files
are immutable for readers. Concurrent writers to one table are not supported.

Whenever ``fan_in`` segments cover a similar number of batches, they are compacted into one. After
``n`` batches, a row has been rewritten about ``log(n)`` times and a read opens about ``log(n)``
segments.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from basketlab.functions.numeric import zero_if_null
from basketlab.plans.joins import can_broadcast, union_all
from basketlab.plans.ranking import get_top_k_per_group
from basketlab.plans.sieve import build_bloom_filter_from_table
from basketlab.plans.sizing import repartition_by_keys
from basketlab.plans.staging import materialize, scratch_scope
from basketlab.schemas import conform_to_schema, create_empty_table
from basketlab.sources.buckets import KeyFilter, list_data_folders, write_bucketed
from basketlab.sources.paths import ManagedFolder, StoragePath

COMPACTION_FAN_IN = 8

# Spark's readers skip this subfolder, so segments can be stored inside a table's export folder.
_SEGMENTS_FOLDER = "_batches"
_SEGMENT_NAME_PATTERN = re.compile(r"(\d+)-(\d+)-[0-9a-f]+")


class _Segment(NamedTuple):
    """A folder holding the batches numbered from ``first`` (inclusive) to ``end`` (exclusive)."""

    first: int
    end: int
    path: str
    batch_names: frozenset[str]


class _SegmentStore:
    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        bucket_key: str | None = None,
        fan_in: int = COMPACTION_FAN_IN,
    ) -> None:
        self.spark = spark
        self.schema = schema
        self._root = StoragePath(spark, f"{folder}/{_SEGMENTS_FOLDER}")
        self._bucket_key = bucket_key
        self._fan_in = fan_in
        self._marked: dict[str, _Segment] = {}
        self._written: dict[str, ManagedFolder] = {}

    def has(self, batch_name: str) -> bool:
        """Return whether the named batch has been committed."""
        return any(batch_name in segment.batch_names for segment in self._live_runs())

    def has_begun(self) -> bool:
        """Return whether any batch has been committed."""
        return bool(self._live_runs())

    def read(self, key_filter: KeyFilter | None = None) -> DataFrame:
        """Read the current rows, pruning buckets and filtering by ``key_filter`` if given."""
        return self._combine(self._live_runs(), key_filter)

    def superseded_folders(self) -> list[str]:
        """List the segment folders superseded by compaction.

        A writer deletes its own superseded segments at the next compaction, giving in-flight reads
        time to finish. Segments left by earlier processes are listed here for a retention policy.
        """
        active_paths = {segment.path for segment in self._live_runs()}
        return [
            segment.path
            for segment in self._marked.values()
            if segment.path not in active_paths
        ]

    def _combine(
        self, segments: Sequence[_Segment], key_filter: KeyFilter | None
    ) -> DataFrame:
        return self._scan(segments, key_filter)

    def _scan(
        self, segments: Sequence[_Segment], key_filter: KeyFilter | None
    ) -> DataFrame:
        folders = [
            path
            for segment in segments
            for path in list_data_folders(self.spark, segment.path, key_filter)
        ]
        if not folders:
            return create_empty_table(self.spark, self.schema)
        df = self.spark.read.schema(self.schema).parquet(*folders)
        return key_filter.select_from(df) if key_filter else df

    def _apply(self, df: DataFrame, batch_name: str) -> bool:
        segments = self._live_runs()
        if any(batch_name in segment.batch_names for segment in segments):
            return False
        batch_number = segments[-1].end if segments else 0
        self._write(
            conform_to_schema(df, self.schema, batch_name),
            batch_number,
            batch_number + 1,
            [batch_name],
        )
        if self._foldable():
            for path in set(self.superseded_folders()) & set(self._written):
                self._written.pop(path).remove()
        while segments := self._foldable():
            batch_names = [
                name for segment in segments for name in sorted(segment.batch_names)
            ]
            self._write(
                self._combine(segments, None),
                segments[0].first,
                segments[-1].end,
                batch_names,
            )
        return True

    def _foldable(self) -> list[_Segment]:
        """Return the segments to compact, once ``fan_in`` are in the latest one's size tier."""
        segments = self._live_runs()
        same_tier = [
            s
            for s in segments
            if s.end - s.first < 2 * (segments[-1].end - segments[-1].first)
        ]
        return (
            segments[segments.index(same_tier[0]) :]
            if len(same_tier) >= self._fan_in
            else []
        )

    def _write(
        self, df: DataFrame, first: int, end: int, batch_names: Sequence[str]
    ) -> None:
        folder = self._root.new_subfolder(f"{first:010d}-{end:010d}")
        if self._bucket_key:
            write_bucketed(df, folder.name, self._bucket_key)
        else:
            df.write.parquet(folder.name)
        StoragePath(self.spark, f"{folder.name}/_NAMES").write_text(
            json.dumps(batch_names)
        )
        StoragePath(self.spark, f"{folder.name}/_APPLIED").touch()
        self._written[folder.name] = folder

    def _live_runs(self) -> list[_Segment]:
        """Return committed, non-superseded segments, oldest first, caching their metadata."""
        segments_by_name = {
            name: self._marked.get(name) or self._open(name)
            for name in self._root.children()
        }
        self._marked = {
            name: segment for name, segment in segments_by_name.items() if segment
        }
        active_segments: list[_Segment] = []
        for segment in sorted(self._marked.values(), key=lambda s: (s.first, -s.end)):
            if not active_segments or segment.first >= active_segments[-1].end:
                active_segments.append(segment)
        return active_segments

    def _open(self, name: str) -> _Segment | None:
        path = f"{self._root.name}/{name}"
        name_match = _SEGMENT_NAME_PATTERN.fullmatch(name)
        if not name_match or not StoragePath(self.spark, f"{path}/_APPLIED").exists():
            return None
        batch_names = json.loads(StoragePath(self.spark, f"{path}/_NAMES").read_text())
        return _Segment(*map(int, name_match.groups()), path, frozenset(batch_names))


class AppendTable(_SegmentStore):
    """An append-only table with idempotent batch writes, bucketed by ``bucket_key`` if given."""

    def append(self, df: DataFrame, batch_name: str) -> bool:
        """Append the rows. Return False without writing if the batch is already committed."""
        return self._apply(df, batch_name)


class KeyedTable(_SegmentStore):
    """A merge-on-read table with one row per non-null key, taken from the latest batch to write it.

    An upsert writes only the incoming rows. For tables that serve point lookups, set
    ``bucket_key`` to one of the key columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        keys: Sequence[str],
        bucket_key: str | None = None,
        fan_in: int = COMPACTION_FAN_IN,
    ) -> None:
        super().__init__(spark, folder, schema, bucket_key, fan_in)
        self.keys = list(keys)

    def initialize(self, df: DataFrame) -> bool:
        """Write the initial load. Return False without writing if any batch is already committed."""
        return not self.has_begun() and self.upsert(df, "starting rows")

    def upsert(self, df: DataFrame, batch_name: str) -> bool:
        """Insert or replace rows, one per key. Return False if the batch is already committed."""
        return self._apply(df, batch_name)

    def add(self, increments_df: DataFrame, batch_name: str) -> bool:
        """Add ``increments_df`` (one row per key) to the current values and upsert the sums."""
        if self.has(batch_name):
            return False
        value_columns = [name for name in self.schema.names if name not in self.keys]
        sum_exprs = {
            name: F.col(name) + zero_if_null(F.col("current")[name])
            for name in value_columns
        }
        with scratch_scope(self.spark):
            increments_df = materialize(increments_df, self.spark)
            current_df = self.read(KeyFilter(increments_df, self.keys))
            current_df = current_df.select(
                *self.keys, F.struct(value_columns).alias("current")
            )
            totals_df = increments_df.join(current_df, self.keys, "left").withColumns(
                sum_exprs
            )
            return self.upsert(totals_df, batch_name)

    def laid_over(
        self, base_df: DataFrame, key_filter: KeyFilter | None = None
    ) -> DataFrame:
        """Return ``base_df`` with this table's rows applied as upserts.

        Columns that exist only in ``base_df`` keep their values and are null for new keys.
        """
        if not self.has_begun():
            return base_df
        updates_df = self.read(key_filter)
        unchanged_df = base_df.join(updates_df, self.keys, "left_anti")
        if extra_columns := [
            name for name in base_df.columns if name not in self.schema.names
        ]:
            updates_df = updates_df.join(
                base_df.select(*self.keys, *extra_columns), self.keys, "left"
            )
        return unchanged_df.unionByName(updates_df, allowMissingColumns=True)

    def _combine(
        self, segments: Sequence[_Segment], key_filter: KeyFilter | None
    ) -> DataFrame:
        """Merge the segments, keeping the latest row for each key.

        The oldest segment is by far the largest, so it is only anti-joined with the newer keys.
        If those are too large to broadcast, a Bloom filter identifies the rows that are definitely
        unchanged. The rest are shuffled once, by bucket key, which preserves data locality in the
        files and so compresses far better than partitioning by all keys.
        """
        oldest_df = self._scan(segments[:1], key_filter)
        if len(segments) <= 1:
            return oldest_df
        versioned_dfs = [
            self._scan([segment], key_filter).withColumn("_first", F.lit(segment.first))
            for segment in segments
        ]
        updated_keys_df = self._scan(segments[1:], key_filter).select(self.keys)
        if can_broadcast(updated_keys_df):
            unchanged_df = oldest_df.join(updated_keys_df, self.keys, "left_anti")
            return self._newest(union_all(versioned_dfs[1:])).unionByName(unchanged_df)
        partition_keys = (
            [self._bucket_key] if self._bucket_key in self.keys else self.keys
        )
        if key_filter:
            # The caller filters these rows itself and reuses this partitioning downstream.
            return self._newest(
                repartition_by_keys(union_all(versioned_dfs), *partition_keys)
            )
        maybe_updated = build_bloom_filter_from_table(updated_keys_df, self.keys)
        candidates_df = union_all(
            [versioned_dfs[0].filter(maybe_updated), *versioned_dfs[1:]]
        )
        return self._newest(
            repartition_by_keys(candidates_df, *partition_keys)
        ).unionByName(oldest_df.filter(~maybe_updated))

    def _newest(self, versioned_df: DataFrame) -> DataFrame:
        latest_df = get_top_k_per_group(versioned_df, self.keys, [F.desc("_first")], 1)
        return latest_df.select(self.schema.names)
