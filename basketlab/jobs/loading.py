"""Load the source system's CSV exports into the typed tables used by all downstream jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketlab.operators.quality import profile_tables
from basketlab.plans.concurrent import map_concurrently
from basketlab.plans.staging import materialize, scratch_scope
from basketlab.schemas import SOURCE_TABLES
from basketlab.sources.csv_files import read_csv_typed
from basketlab.sources.paths import StoragePath
from basketlab.sources.tables import GroceryTables, store_table

# Maps each table name to its CSV export, which may be a file or a directory of files.
EXPORT_FILES = {
    "aisles": "aisles.csv",
    "departments": "departments.csv",
    "products": "products.csv",
    "grocery_orders": "orders.csv",
    "prior_lines": "order_products__prior.csv",
    "train_lines": "order_products__train.csv",
}


def load_exports(spark: SparkSession, csv_folder: str, table_folder: str) -> DataFrame:
    """Write the six exports as typed tables and return their row and column counts.

    A missing file, missing column or type mismatch fails the job. Existing tables are overwritten,
    but only after all exports have been parsed. Raises ``FileExistsError`` if orders or lines have
    been merged into ``table_folder``, since a new export may already contain them.
    """
    exports = [
        read_csv_typed(spark, f"{csv_folder}/{EXPORT_FILES[name]}", schema)
        for name, schema in SOURCE_TABLES.items()
    ]
    tables = GroceryTables(spark, table_folder)
    if any(StoragePath(spark, path).exists() for path in tables.changes.values()):
        raise FileExistsError(
            f"{table_folder} holds merged changes; load into a new folder"
        )
    target_paths = [tables.locations[name] for name in SOURCE_TABLES]
    with scratch_scope(spark):
        if any(StoragePath(spark, path).exists() for path in target_paths):
            exports = map_concurrently(spark, materialize, exports)
        written_dfs = map_concurrently(
            spark, lambda args: store_table(*args), zip(exports, target_paths)
        )
    return profile_tables(dict(zip(SOURCE_TABLES, written_dfs)))
