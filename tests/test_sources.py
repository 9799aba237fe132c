"""Test CSV I/O, input tables, the feature store and batch tables."""

import math
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType

from basketlab.schemas import (
    ORDER_LINES,
    ORDERS,
    PRODUCTS,
    USER_PRODUCT_HISTORY,
    build_schema,
)
from basketlab.sources.batch_tables import AppendTable, KeyedTable
from basketlab.sources.buckets import KeyFilter
from basketlab.sources.csv_files import read_csv_inferred, read_csv_typed, write_csv
from basketlab.sources.feature_store import FORMATS, FeatureStore
from basketlab.sources.tables import GroceryTables, read_table, store_table
from tests.compare import assert_same_table, to_sorted_rows

AMOUNTS_SCHEMA = build_schema(key=LongType(), amount=LongType())


@pytest.fixture
def csv_file(tmp_path):
    def write(text, name="table.csv"):
        (tmp_path / name).write_bytes(text.encode())
        return str(tmp_path / name)

    return write


def make_amounts_df(spark, *rows):
    return spark.createDataFrame(rows, AMOUNTS_SCHEMA)


def make_failing_df(spark):
    amount = F.when(F.col("id") < 3, 0).otherwise(F.raise_error("executor lost"))
    return spark.range(4, numPartitions=4).select(
        F.col("id").alias("key"), amount.alias("amount")
    )


def test_csv_round_trip_preserves_special_characters(spark, odd, tmp_path):
    write_csv(odd.products.repartition(3), str(tmp_path))
    expected = odd.products.withColumn(
        "product_name", F.nullif("product_name", F.lit(""))
    )
    assert_same_table(read_csv_typed(spark, str(tmp_path), PRODUCTS), expected)
    assert_same_table(read_csv_inferred(spark, str(tmp_path)), expected)


def test_typed_read_matches_columns_by_name_and_treats_nan_as_null(spark, csv_file):
    header = ",".join(["note", *reversed(ORDERS.names)])
    path = csv_file(f'{header}\r\nx,NaN,,6,2,NA,7,1\r\n"y,z",0.5,23,0,3,"",7,2\r\n')
    assert to_sorted_rows(read_csv_typed(spark, path, ORDERS)) == [
        (1, 7, "NA", 2, 6, None, None),
        (2, 7, None, 3, 0, 23, 0.5),
    ]


def test_large_csv_without_multiline_fields_is_split_into_partitions(
    spark, csv_file, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "1k"})
    path = csv_file(",".join(PRODUCTS.names) + '\n1,"a, ""b""",2,3' * 500)
    products = read_csv_typed(spark, path, PRODUCTS)
    assert products.select(F.spark_partition_id()).distinct().count() > 1
    assert to_sorted_rows(products) == [(1, 'a, "b"', 2, 3)] * 500


# These malformed records are synthetic test data.
@pytest.mark.parametrize(
    "record", ["1,two,3,4", "1,2,3.5,4", "1,2,9999999999,4", "1,2,3", "1,2,3,4,5"]
)
def test_typed_read_rejects_malformed_record(spark, csv_file, record):
    path = csv_file(",".join(ORDER_LINES.names) + f"\n{record}\n")
    with pytest.raises(Exception, match="must be|MALFORMED_RECORD|FAILED_READ_FILE"):
        read_csv_typed(spark, path, ORDER_LINES).collect()


@pytest.mark.parametrize("gap", ["7d", "3f", "0x1p3", "1e", "."])
def test_typed_read_rejects_malformed_double(spark, csv_file, gap):
    with pytest.raises(Exception, match="must be double"):
        read_csv_typed(
            spark, csv_file(f"gap\n{gap}\n"), build_schema(gap=DoubleType())
        ).collect()


def test_typed_read_parses_doubles_with_signs_and_exponents(spark, csv_file):
    path = csv_file("gap\n-Infinity\n-.5\n+2.\n1E3\nnan\n")
    gaps = read_csv_typed(spark, path, build_schema(gap=DoubleType()))
    assert [row.gap for row in gaps.collect()] == [-math.inf, -0.5, 2.0, 1000.0, None]


@pytest.mark.parametrize("header", ["first,last", '"first","last"'])
def test_quoted_newlines_are_preserved_in_crlf_file(spark, csv_file, header):
    path = csv_file(f'{header}\r\n"a\r\nb",plain\r\n"c\nd","e\r\nf"\r\n\r\ng,\r\n\r\n')
    df = read_csv_inferred(spark, path)
    assert df.columns == ["first", "last"]
    assert to_sorted_rows(df) == [("a\r\nb", "plain"), ("c\nd", "e\r\nf"), ("g", None)]


def test_typed_read_fails_fast_on_missing_column(spark, csv_file):
    with pytest.raises(ValueError, match="reordered"):
        read_csv_typed(
            spark, csv_file("order_id,product_id,add_to_cart_order\n"), ORDER_LINES
        )


def test_schema_inference_keeps_codes_as_strings_and_honors_declared_types(
    spark, csv_file
):
    path = csv_file(
        "id,code,share,huge,small,no.value\n-5,0042,1,99999999999999999999,1,\n6,7,2.5,1,2,\n"
    )
    df = read_csv_inferred(spark, path, declared={"small": IntegerType()})
    expected_dtypes = ["bigint", "string", "double", "string", "int", "bigint"]
    assert [dtype for _, dtype in df.dtypes] == expected_dtypes
    assert to_sorted_rows(df)[0] == (-5, "0042", 1.0, "99999999999999999999", 1, None)


def test_only_optional_tables_may_be_missing(spark, tmp_path):
    tables = GroceryTables(spark, str(tmp_path), optional=["prior_lines"])
    assert tables.prior_lines.schema == ORDER_LINES and tables.prior_lines.isEmpty()
    assert tables.missing == [f"{tmp_path}/prior_lines.parquet"]
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        tables.require("train_lines")


def test_corrupt_optional_table_raises(spark, tmp_path):
    (tmp_path / "prior_lines.parquet").write_text("made-up bytes that are not Parquet")
    with pytest.raises(Exception, match="(?i)footer"):
        GroceryTables(spark, str(tmp_path), optional=["prior_lines"]).require(
            "prior_lines"
        )


def test_table_with_missing_column_is_rejected(spark, tiny, tmp_path):
    tiny.orders.drop("eval_set").write.parquet(f"{tmp_path}/grocery_orders.parquet")
    with pytest.raises(ValueError, match="eval_set"):
        GroceryTables(spark, str(tmp_path)).require("grocery_orders")


@pytest.mark.parametrize("write", [write_csv, store_table])
@pytest.mark.parametrize(
    "name",
    [
        "notes.txt",
        "metadata.csv",
        "_notes.txt",
        "part-list.csv",
        "metadata",
        "stages/plan",
    ],
)
def test_write_does_not_overwrite_folder_with_unrelated_files(
    tiny, tmp_path, write, name
):
    unrelated_file = tmp_path / name
    unrelated_file.parent.mkdir(exist_ok=True)
    unrelated_file.write_text("keep me")
    with pytest.raises(FileExistsError, match=unrelated_file.name):
        write(tiny.products, str(tmp_path))
    assert unrelated_file.exists()


@pytest.mark.parametrize("file_format", FORMATS)
def test_feature_store_overwrites_tables_and_preserves_precision(
    spark, tmp_path, file_format
):
    store = FeatureStore(spark, str(tmp_path), file_format)
    rows = [(1, 1 / 3), (2, None), (3, 1e-300), (2**40, math.inf)]
    rates = spark.createDataFrame(rows, "product_id long, product_reorder_rate double")
    store.write(
        "product_reorder_rate", rates.withColumn("product_id", -F.col("product_id"))
    )
    assert to_sorted_rows(store.write("product_reorder_rate", rates)) == rows
    assert to_sorted_rows(store.read("product_reorder_rate")) == rows


def test_feature_store_csv_has_header_and_writes_nulls_as_empty_fields(spark, tmp_path):
    rates = spark.createDataFrame(
        [(2, None)], "product_id long, product_reorder_rate double"
    )
    FeatureStore(spark, str(tmp_path)).write("product_reorder_rate", rates.coalesce(1))
    (output_file,) = tmp_path.glob("product_reorder_rate/*.csv")
    assert output_file.read_text() == "product_id,product_reorder_rate\n2,\n"


def test_feature_store_reads_legacy_history_schema_with_label_column(
    spark, csv_file, tmp_path
):
    header = "reordered,user_product_last_order,product_id,user_id,user_product_reorder_count,extra"
    csv_file(f"{header}\n1,9,2,1,3,x\n", name="user_product_history")
    history = FeatureStore(spark, str(tmp_path)).read("user_product_history")
    assert history.columns == [*USER_PRODUCT_HISTORY.names, "reordered"]
    assert to_sorted_rows(history) == [(1, 2, 3, 9, 1)]


def test_append_is_idempotent_per_batch(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), AMOUNTS_SCHEMA)
    assert to_sorted_rows(table.read()) == []
    applied = [
        table.append(make_amounts_df(spark, (1, 1)), name)
        for name in ("a/b.c", "d", "a/b.c")
    ]
    assert applied == [True, True, False]
    assert to_sorted_rows(table.read()) == [(1, 1), (1, 1)]


@pytest.mark.parametrize("bucket_key", [None, "key"])
def test_upsert_keeps_latest_values_across_compactions(spark, tmp_path, bucket_key):
    table = KeyedTable(
        spark, str(tmp_path), AMOUNTS_SCHEMA, ["key"], bucket_key, fan_in=2
    )
    expected = {}
    for batch_id in range(6):
        rows = {0: batch_id, batch_id: None, batch_id + 1: batch_id}
        assert table.upsert(make_amounts_df(spark, *rows.items()), f"batch {batch_id}")
        expected.update(rows)
        assert dict(to_sorted_rows(table.read())) == expected
    assert not table.upsert(make_amounts_df(spark, (0, -1)), "batch 1")
    key_filter = KeyFilter(make_amounts_df(spark, (0, 0), (2, 0), (9, 0)), ["key"])
    assert to_sorted_rows(table.read(key_filter)) == [(0, 5), (2, None)]
    active_paths = "".join(table.read().inputFiles())
    superseded = table.superseded_folders()
    assert superseded and not any(folder in active_paths for folder in superseded)


def test_compaction_bounds_folder_count_and_retains_batch_names(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), AMOUNTS_SCHEMA, fan_in=4)
    max_folder_count = 0
    for batch_id in range(50):
        table.append(
            spark.sql(f"SELECT {batch_id} AS key, 1 AS amount"), f"batch {batch_id}"
        )
        max_folder_count = max(max_folder_count, len(list(tmp_path.glob("*/*"))))
    assert max_folder_count <= 20

    existing_paths = set(tmp_path.glob("*/*"))
    reopened = AppendTable(spark, str(tmp_path), AMOUNTS_SCHEMA, fan_in=2)
    assert all(reopened.has(f"batch {batch_id}") for batch_id in range(50))
    for batch_id in (50, 51):
        assert reopened.append(
            make_amounts_df(spark, (batch_id, 1)), f"batch {batch_id}"
        )
    assert to_sorted_rows(reopened.read()) == [(batch_id, 1) for batch_id in range(52)]
    assert existing_paths <= set(tmp_path.glob("*/*"))


def test_key_filter_prunes_buckets(spark, tmp_path):
    df = spark.range(100).selectExpr("id AS key", "id AS amount")
    table = KeyedTable(
        spark, f"{tmp_path}/keyed", AMOUNTS_SCHEMA, ["key"], bucket_key="key"
    )
    table.initialize(df)
    table.add(df, "again")
    store_table(df, f"{tmp_path}/plain", bucket_key="key")
    key_filter = KeyFilter(make_amounts_df(spark, (7, 0)), ["key"])
    results_by_amount = {
        14: table.read(key_filter),
        7: read_table(spark, f"{tmp_path}/plain", key_filter),
    }
    for amount, result_df in results_by_amount.items():
        assert to_sorted_rows(result_df) == [(7, amount)]
        assert len({Path(uri).parent.name for uri in result_df.inputFiles()}) == 1

    for subset_df in (df.filter("key = 0"), df.limit(0)):
        assert_same_table(
            store_table(subset_df, f"{tmp_path}/plain", bucket_key="key"), subset_df
        )
        empty_filter = KeyFilter(df.limit(0), ["key"])
        assert_same_table(
            read_table(spark, f"{tmp_path}/plain", empty_filter), df.limit(0)
        )


def test_add_is_idempotent_per_batch(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), AMOUNTS_SCHEMA, ["key"])
    table.add(make_amounts_df(spark, (1, 5), (2, 5)), "first")
    for _ in range(2):
        table.add(make_amounts_df(spark, (2, 1), (3, 1)), "second")
    assert to_sorted_rows(table.read()) == [(1, 5), (2, 6), (3, 1)]


def test_failed_upsert_leaves_table_unchanged_and_can_be_retried(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), AMOUNTS_SCHEMA, ["key"])
    assert table.initialize(make_amounts_df(spark, (1, 10)))
    with pytest.raises(Exception, match="executor lost"):
        table.upsert(make_failing_df(spark), "next")
    assert to_sorted_rows(table.read()) == [(1, 10)]
    assert table.upsert(make_amounts_df(spark, (2, 20)), "next")
    assert not table.initialize(make_amounts_df(spark, (1, 99)))
    assert to_sorted_rows(table.read()) == [(1, 10), (2, 20)]
