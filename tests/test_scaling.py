"""Test the physical plan properties that determine behavior at scale."""

import pytest
from pyspark.sql import functions as F

from basketlab.operators import baskets, features, products, purchases, quality
from basketlab.plans.joins import MAX_BROADCAST_ROWS, join_lookup, join_summary
from basketlab.plans.staging import materialize
from basketlab.queries import affinity, customers, estimates, exploration, modeling
from basketlab.sources.tables import GroceryTables
from tests.compare import assert_same_table


def get_executed_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.fixture
def as_if_large(configure):
    """Simulate large inputs: no auto-broadcast, no file coalescing, and a 4 KB skew threshold."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.files.maxPartitionBytes": "4m",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        }
    )


@pytest.fixture(scope="module")
def hot_lines(spark):
    """Return skewed order lines in which every third row belongs to order 0."""
    row_id = F.col("id")
    return materialize(
        spark.range(60_000, numPartitions=4).select(
            F.when(row_id % 3 == 0, 0).otherwise(row_id % 5000).alias("order_id"),
            F.when(row_id % 3 == 0, 0)
            .otherwise(F.pmod(F.xxhash64(row_id), F.lit(300)))
            .alias("product_id"),
            F.hash(row_id).alias("add_to_cart_order"),
            F.hash(row_id, row_id).alias("reordered"),
        )
    )


@pytest.fixture(scope="module")
def many_orders(spark):
    row_id = F.col("id")
    columns = {
        "order_id": row_id,
        "user_id": row_id % 500,
        "order_number": (row_id / 500 + 1).cast("int"),
    }
    return materialize(spark.range(5000).withColumns(columns))


def compute_max_partition_share(df):
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_skewed_order_is_spread_across_partitions(
    as_if_large, configure, hot_lines, many_orders
):
    configure({"spark.sql.adaptive.enabled": "false"})
    assert compute_max_partition_share(hot_lines.join(many_orders, "order_id")) > 1 / 3
    assert (
        compute_max_partition_share(
            purchases.join_lines_with_users(hot_lines, many_orders)
        )
        < 0.1
    )
    assert compute_max_partition_share(baskets.filter_multi_item_lines(hot_lines)) < 0.1
    assert (
        compute_max_partition_share(quality.audit_reorder_flags(hot_lines, many_orders))
        < 0.1
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_lookup_with_hot_keys_matches_plain_join(
    as_if_large, hot_lines, many_orders, how
):
    order_id = F.col("order_id")
    skewed_join_key = (
        F.when(order_id < 3000, order_id).when(order_id < 4000, -1).cast("int")
    )
    lines = hot_lines.withColumn("order_id", skewed_join_key)
    orders = many_orders.filter("order_id % 7 != 1")
    joined = join_lookup(lines, orders, "order_id", how)
    assert "BroadcastHashJoin" in get_executed_plan(joined)
    assert_same_table(joined, lines.join(orders, "order_id", how))


def test_join_summary_broadcasts_only_when_row_count_is_known_and_small(
    as_if_large, hot_lines
):
    def get_join_plan(row_count):
        summary = hot_lines.groupBy("product_id").count()
        return get_executed_plan(
            join_summary(hot_lines, summary, "product_id", "inner", row_count)
        )

    assert "BroadcastHashJoin" in get_join_plan(300)
    assert "skew=true" in get_join_plan(MAX_BROADCAST_ROWS + 1)
    assert "skew=true" in get_join_plan(None)


def test_scans_use_column_pruning_and_predicate_pushdown(odd):
    plan = get_executed_plan(products.aggregate_product_sales(odd.prior_lines))
    assert "ReadSchema: struct<product_id:bigint,reordered:int>" in plan
    assert "PushedFilters: [IsNotNull(product_id)]" in plan
    plan = get_executed_plan(features.user_order_counts(odd.orders))
    assert "PushedFilters: [In(eval_set, [prior,train])]" in plan
    assert "days_since_prior_order" not in plan


@pytest.mark.parametrize(
    "query, most",
    [
        (exploration.exploration_run, 4),
        (customers.customer_profile, 2),
        (modeling.training_set_full, 2),
        (estimates.approx_frequent_pairs, 2),
        (affinity.pair_association_rules, 2),
        (estimates.sample_prior_lines, 1),
    ],
)
def test_prior_lines_scan_count_is_bounded(
    spark, medium, medium_folder, configure, monkeypatch, query, most
):
    # As at scale, the catalog is below the broadcast threshold and the orders table is above it.
    configure({"spark.sql.autoBroadcastJoinThreshold": "40k"})
    row_count = medium.prior_lines.count()
    rows_read = spark.sparkContext.accumulator(0)
    original_open = GroceryTables._open

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    def instrumented_open(tables, name):
        df = original_open(tables, name)
        return df.mapInArrow(count_rows, df.schema) if name == "prior_lines" else df

    monkeypatch.setattr(GroceryTables, "_open", instrumented_open)
    query(spark, medium_folder).write.format("noop").mode("append").save()
    assert row_count <= rows_read.value <= most * row_count


def test_catalog_join_does_not_force_broadcast(as_if_large, odd):
    catalog = purchases.build_product_catalog(odd.products, odd.aisles, odd.departments)
    details = purchases.build_purchase_details(odd.prior_lines, odd.orders, catalog)
    assert "Broadcast" not in get_executed_plan(details)


@pytest.mark.parametrize(
    "query",
    [
        customers.customer_profile,
        modeling.training_set_full,
    ],
)
def test_large_queries_avoid_nested_loops_single_partitions_and_python_udfs(
    spark, odd_folder, query
):
    plan = get_executed_plan(query(spark, odd_folder))
    for slow_operator in (
        "CartesianProduct",
        "NestedLoop",
        "SinglePartition",
        "EvalPython",
    ):
        assert slow_operator not in plan
