"""Typed input tables, each stored as a Parquet file or folder named ``<table>.parquet``."""

from __future__ import annotations

import logging
from collections.abc import Collection

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from basketlab.schemas import (
    INPUT_TABLES,
    ORDER_LINES,
    ORDERS,
    SOURCE_TABLES,
    conform_to_schema,
    create_empty_table,
)
from basketlab.sources.batch_tables import AppendTable, KeyedTable
from basketlab.sources.buckets import KeyFilter, list_data_folders, write_bucketed
from basketlab.sources.paths import StoragePath

logger = logging.getLogger(__name__)


def store_table(rows: DataFrame, path: str, bucket_key: str | None = None) -> DataFrame:
    """Write ``rows`` as Parquet, overwriting previous output, and return the stored table."""
    spark = rows.sparkSession
    StoragePath(spark, path).require_replaceable()
    if bucket_key:
        write_bucketed(rows, path, bucket_key, "overwrite")
    else:
        rows.write.parquet(path, mode="overwrite")
    return spark.read.schema(rows.schema).parquet(path).select(rows.columns)


def read_table(
    spark: SparkSession, path: str, key_filter: KeyFilter | None = None
) -> DataFrame:
    """Read a Parquet table, pruning buckets and filtering by ``key_filter`` if given."""
    folders = list_data_folders(spark, path, key_filter)
    if not folders:
        return create_empty_table(
            spark, spark.read.parquet(list_data_folders(spark, path)[0]).schema
        )
    df = spark.read.parquet(*folders)
    return key_filter.select_from(df) if key_filter else df


class GroceryTables:
    """The input tables in one folder, each loaded and schema-validated on first access.

    Orders upserted and prior lines appended after the initial load are stored in
    ``changes_folder``, which defaults to ``folder``. These changes are merged on read.

    A table listed in ``optional`` is read as empty if its path does not exist. The path is then
    logged and recorded in ``missing``. Any other read error is raised.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        optional: Collection[str] = (),
        changes_folder: str | None = None,
    ) -> None:
        self.spark = spark
        self.locations = {name: f"{folder}/{name}.parquet" for name in INPUT_TABLES}
        self.changes = {
            name: f"{changes_folder or folder}/{name}.changes"
            for name in ("grocery_orders", "prior_lines")
        }
        self.missing: list[str] = []
        self._optional = optional
        self._opened: dict[str, DataFrame] = {}

    def has_lines(self, batch_name: str) -> bool:
        """Return whether the named batch has been appended to ``prior_lines``."""
        return self._added_lines().has(batch_name)

    def add_lines(self, lines_df: DataFrame, batch_name: str) -> bool:
        """Append a batch to ``prior_lines``. Return False if the batch is already committed."""
        self._opened.pop("prior_lines", None)
        return self._added_lines().append(lines_df, batch_name)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._with_changes(name, self._open(name))
        return self._opened[name]

    def require(self, *names: str) -> dict[str, DataFrame]:
        """Open the named tables eagerly, so that a job fails fast on invalid input."""
        return {name: self[name] for name in names}

    def sources(self) -> dict[str, DataFrame]:
        """Return the six tables exported by the upstream shop system, keyed by name."""
        return self.require(*SOURCE_TABLES)

    @property
    def aisles(self) -> DataFrame:
        return self["aisles"]

    @property
    def departments(self) -> DataFrame:
        return self["departments"]

    @property
    def products(self) -> DataFrame:
        return self["products"]

    @property
    def orders(self) -> DataFrame:
        return self["grocery_orders"]

    @property
    def prior_lines(self) -> DataFrame:
        return self["prior_lines"]

    @property
    def train_lines(self) -> DataFrame:
        return self["train_lines"]

    @property
    def order_files(self) -> DataFrame:
        return self["order_files"]

    @property
    def requests(self) -> DataFrame:
        return self["recommendation_requests"]

    @property
    def till_lines(self) -> DataFrame:
        return self["till_lines"]

    def _open(self, name: str) -> DataFrame:
        location = self.locations[name]
        schema = INPUT_TABLES[name]
        try:
            df = self.spark.read.parquet(location)
        except AnalysisException as error:
            if name not in self._optional or error.getCondition() != "PATH_NOT_FOUND":
                raise
            logger.warning(
                "optional input %s is missing; going on without its rows", location
            )
            self.missing.append(location)
            return create_empty_table(self.spark, schema)
        return conform_to_schema(df, schema, location)

    def _with_changes(self, name: str, base_df: DataFrame) -> DataFrame:
        if name == "grocery_orders":
            updates_table = KeyedTable(
                self.spark, self.changes[name], ORDERS, ["order_id"]
            )
            return updates_table.laid_over(base_df)
        if (
            name == "prior_lines"
            and (appended_lines_table := self._added_lines()).has_begun()
        ):
            return base_df.unionByName(appended_lines_table.read())
        return base_df

    def _added_lines(self) -> AppendTable:
        return AppendTable(self.spark, self.changes["prior_lines"], ORDER_LINES)
