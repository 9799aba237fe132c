"""Test job outputs, idempotency and handling of missing or invalid input."""

from dataclasses import replace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from basketlab.jobs import exploration, features, loading
from basketlab.jobs.history import IncrementalHistoryTable
from basketlab.operators import baskets, products, sampling
from basketlab.operators.features import user_product_history
from basketlab.plans.staging import materialize
from basketlab.queries import modeling
from basketlab.queries.deliveries import UPSERT_DELIVERED_ORDERS_SQL
from basketlab.queries.exploration import REPORT_STATEMENTS
from basketlab.schemas import ORDER_LINES
from basketlab.sources.csv_files import write_csv
from basketlab.sources.tables import GroceryTables
from tests import shops
from tests.compare import assert_same_table, to_sorted_rows, run_sql


@pytest.fixture(scope="module")
def medium_training(spark, medium_folder):
    return materialize(modeling.training_set_full(spark, medium_folder))


@pytest.fixture
def folder_without_lines(tmp_path):
    for name, rows in shops.TINY_SHOP.items():
        if name != "prior_lines":
            shops.write_table(tmp_path / "tables" / f"{name}.parquet", name, rows)
    return f"{tmp_path}/tables"


def test_load_preserves_rows_and_invalid_export_does_not_overwrite(
    spark, odd, tmp_path
):
    exports_dir = f"{tmp_path}/exports"
    target_dir = f"{tmp_path}/tables"
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        loading.load_exports(spark, exports_dir, target_dir)
    for name, file_name in loading.EXPORT_FILES.items():
        write_csv(
            odd[name].select(odd[name].columns[::-1]), f"{exports_dir}/{file_name}"
        )
    assert loading.load_exports(spark, exports_dir, target_dir).count() == 6

    # Synthetic export with a type mismatch.
    invalid_df = odd.prior_lines.withColumn("reordered", F.lit("yes"))
    write_csv(invalid_df, f"{exports_dir}/{loading.EXPORT_FILES['prior_lines']}")
    with pytest.raises(Exception, match="reordered must be int, but holds yes"):
        loading.load_exports(spark, exports_dir, target_dir)
    assert_same_table(GroceryTables(spark, target_dir).prior_lines, odd.prior_lines)


def test_full_exploration_overwrites_sampled_reports(spark, odd_folder, odd, tmp_path):
    sampling_config = exploration.SamplingConfig(line_rate=0.5, baskets_for_pairs=1)
    exploration.run_exploration(spark, odd_folder, str(tmp_path), sampling_config)
    expected_missing_counts = run_sql(
        REPORT_STATEMENTS["missing_value_counts"], odd_folder
    )
    assert_same_table(
        spark.read.parquet(f"{tmp_path}/missing_value_counts"), expected_missing_counts
    )
    sampled_lines = sampling.sample_lines(odd.prior_lines, 0.5)
    expected_top_products = products.top_products(
        products.aggregate_product_sales(sampled_lines), odd.products
    )
    assert_same_table(
        spark.read.parquet(f"{tmp_path}/top_products"), expected_top_products
    )
    basket = (
        baskets.build_multi_item_baskets(sampling.sample_baskets(sampled_lines, 1))
        .first()
        .product_ids
    )
    pairs = spark.read.parquet(f"{tmp_path}/top_product_pairs").collect()
    assert pairs and all({row.product_a, row.product_b} <= set(basket) for row in pairs)

    exploration.run_exploration(spark, odd_folder, str(tmp_path))
    for report, statement in REPORT_STATEMENTS.items():
        report_df = spark.read.parquet(f"{tmp_path}/{report}")
        assert_same_table(report_df, run_sql(statement, odd_folder))


def test_exploration_tolerates_missing_prior_lines(
    spark, folder_without_lines, tmp_path
):
    report_shapes = exploration.run_exploration(
        spark, folder_without_lines, f"{tmp_path}/reports"
    )
    assert {
        report
        for report, row_count, _ in to_sorted_rows(report_shapes)
        if row_count == 0
    } == {
        "top_products",
        "department_popularity",
        "top_reordered_products",
        "basket_size_histogram",
        "basket_size_density",
        "top_product_pairs",
    }
    profile = to_sorted_rows(spark.read.parquet(f"{tmp_path}/reports/customer_profile"))
    assert [row[-5:] for row in profile] == [("Unknown", 0, 0, 0, 0)] * 3


@pytest.mark.parametrize("job", [features.export_features])
def test_missing_input_fails_before_any_write(
    spark, folder_without_lines, job, tmp_path
):
    with pytest.raises(AnalysisException, match="prior_lines"):
        job(spark, folder_without_lines, f"{tmp_path}/output")
    assert not (tmp_path / "output").exists()


def test_feature_export_is_idempotent(spark, tiny_folder, tmp_path):
    first_run = to_sorted_rows(
        features.export_features(spark, tiny_folder, str(tmp_path))
    )
    assert (
        to_sorted_rows(features.export_features(spark, tiny_folder, str(tmp_path)))
        == first_run
    )
    for name, _, header, _ in first_run:
        files = tmp_path.glob(f"{name}/*.csv")
        assert {csv_path.read_text().split("\n")[0] for csv_path in files} == {header}


def test_incremental_history_merge_matches_full_rebuild(spark, odd, tmp_path):
    batch_id = F.pmod(F.hash(*ORDER_LINES.names), F.lit(3))
    history = IncrementalHistoryTable(spark, str(tmp_path))
    history.start_from(
        user_product_history(odd.prior_lines.filter(batch_id == 0), odd.orders)
    )
    for n, is_new in ((1, True), (2, True), (1, False)):
        assert (
            history.merge(
                odd.prior_lines.filter(batch_id == n), odd.orders, f"part {n}"
            )
            == is_new
        )
    rebuilt = user_product_history(odd.prior_lines, odd.orders)
    assert_same_table(history.read().drop("change"), rebuilt)
