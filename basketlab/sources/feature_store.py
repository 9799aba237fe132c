"""File-based feature store, written by the feature job and read by training and scoring."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, NumericType, StructField, StructType

from basketlab.schemas import FEATURE_TABLES, LABEL, RENAMED_COLUMNS, conform_to_schema
from basketlab.sources.batch_tables import KeyedTable
from basketlab.sources.buckets import KeyFilter
from basketlab.sources.csv_files import (
    cast_to_schema,
    infer_schema,
    read_csv_text,
    write_csv,
)
from basketlab.sources.paths import StoragePath
from basketlab.sources.tables import read_table, store_table

FORMATS = ("csv", "parquet")


@dataclass(frozen=True)
class FeatureStore:
    """Stores each feature table in its own subfolder.

    ``file_format`` sets the output format: CSV for exchange with other tools, or Parquet, bucketed
    by user so that lookups read only the relevant buckets.
    """

    spark: SparkSession
    folder: str
    file_format: str = "csv"

    def __post_init__(self) -> None:
        if self.file_format not in FORMATS:
            raise ValueError(
                f"file_format must be one of {FORMATS}, not {self.file_format!r}"
            )

    def path(self, table_name: str) -> str:
        """Return the table's storage path."""
        return f"{self.folder}/{table_name}"

    def write(self, table_name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table and return a DataFrame backed by the written files."""
        if self.file_format == "parquet":
            bucket_key = "user_id" if "user_id" in df.columns else None
            return store_table(df, self.path(table_name), bucket_key)
        write_csv(df, self.path(table_name))
        return self.spark.read.csv(
            self.path(table_name),
            df.schema,
            header=True,
            enforceSchema=False,
            mode="FAILFAST",
        )

    def read(self, table_name: str, key_filter: KeyFilter | None = None) -> DataFrame:
        """Read the table's current state, restricted to ``key_filter`` if given.

        The result is the base export, which may come from another tool, plus all batches upserted
        into its folder since. See :func:`read_export` for the columns.
        """
        path = self.path(table_name)
        schema = FEATURE_TABLES[table_name]
        keys = [column for column in schema.names if column.endswith("_id")]
        updates_table = KeyedTable(self.spark, path, schema, keys)
        if updates_table.has_begun() and not has_export(self.spark, path):
            return updates_table.read(key_filter)
        return updates_table.laid_over(
            read_export(self.spark, path, schema, key_filter), key_filter
        )


def has_export(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` contains exported files, not just upserted batches."""
    return any(
        not name.startswith(("_", ".")) for name in StoragePath(spark, path).children()
    )


def read_export(
    spark: SparkSession,
    path: str,
    schema: StructType,
    key_filter: KeyFilter | None = None,
) -> DataFrame:
    """Read the CSV or Parquet export at ``path``.

    The schema's columns may appear in any order or under their legacy names. Extra numeric columns
    are kept as additional features, and the label column is kept if present.
    """
    entries = StoragePath(spark, path).children()
    is_parquet = any(name.endswith(".parquet") or "=" in name for name in entries)
    if is_parquet:
        export_df = rename_legacy_columns(read_table(spark, path, key_filter))
    else:
        export_df = rename_legacy_columns(read_csv_text(spark, path, single_line=True))

    extra_columns = export_df.drop(*schema.names, *RENAMED_COLUMNS, LABEL)
    extra_columns = extra_columns.schema if is_parquet else infer_schema(extra_columns)
    fields = [
        *schema,
        *(field for field in extra_columns if isinstance(field.dataType, NumericType)),
    ]
    if LABEL in export_df.columns:
        fields.append(StructField(LABEL, IntegerType()))
    if is_parquet:
        return conform_to_schema(export_df, StructType(fields), path)
    typed_df = cast_to_schema(export_df, StructType(fields), path)
    return key_filter.select_from(typed_df) if key_filter else typed_df


def rename_legacy_columns(features_df: DataFrame) -> DataFrame:
    """Rename each legacy column unless a column with its current name already exists."""
    existing_columns = features_df.columns
    renames = {
        old: new for old, new in RENAMED_COLUMNS.items() if new not in existing_columns
    }
    return features_df.withColumnsRenamed(renames)
