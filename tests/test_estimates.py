"""Test that samples are deterministic and unbiased, and that estimates are close to exact results."""

import bisect
import math
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from basketlab.operators import baskets, customers, estimates, sampling
from basketlab.queries import estimates as queries
from basketlab.schemas import ORDER_LINES
from tests.compare import to_sorted_rows, run_sql


def test_line_sample_is_deterministic_and_keeps_five_percent(
    spark, medium, medium_folder
):
    all_lines = to_sorted_rows(medium.prior_lines)
    sample = to_sorted_rows(queries.sample_prior_lines(spark, medium_folder))
    assert sample == to_sorted_rows(
        sampling.sample_lines(medium.prior_lines.repartition(7))
    )
    assert not Counter(sample) - Counter(all_lines)
    for column_index in (1, 2):
        sample_counts = Counter(row[column_index] for row in sample)
        for value, line_count in Counter(
            row[column_index] for row in all_lines
        ).most_common(4):
            assert abs(sample_counts[value] - line_count / 20) <= math.sqrt(line_count)


def test_line_sample_avoids_shuffle_and_is_independent_of_order_size(spark):
    def get_sampled_orders(order_size):
        order_id = F.floor(F.col("id") / order_size).alias("order_id")
        duplicate_lines = spark.range(200 * order_size).select(
            order_id, F.lit(1).alias("product_id")
        )
        sample = sampling.sample_lines(duplicate_lines)
        assert "Exchange" not in sample._jdf.queryExecution().executedPlan().toString()
        return to_sorted_rows(sample.groupBy("order_id").agg(F.count("*") / order_size))

    assert (
        get_sampled_orders(1)
        == get_sampled_orders(512)
        == get_sampled_orders(513)
        != []
    )


def test_draw_per_copy_samples_duplicate_lines_independently(spark):
    duplicate_lines = spark.range(200_000).select(
        [F.lit(1).alias(name) for name in ORDER_LINES.names]
    )
    assert (
        sampling.sample_lines(duplicate_lines, rate=1.0, draw_per_copy=True).count()
        == 200_000
    )
    sample_size = sampling.sample_lines(duplicate_lines, draw_per_copy=True).count()
    assert (
        sample_size
        == sampling.sample_lines(
            duplicate_lines.repartition(7), draw_per_copy=True
        ).count()
    )
    assert sample_size == pytest.approx(10_000, abs=math.sqrt(200_000))


def test_sampled_baskets_are_complete_and_unbiased(medium):
    all_baskets = dict(
        to_sorted_rows(baskets.build_multi_item_baskets(medium.prior_lines))
    )
    sample = to_sorted_rows(
        baskets.build_multi_item_baskets(
            sampling.sample_baskets(medium.prior_lines, 5000)
        )
    )
    assert len(sample) == 5000
    assert all(all_baskets[order_id] == product_ids for order_id, product_ids in sample)
    median_order_id = list(all_baskets)[len(all_baskets) // 2]
    assert sum(order_id < median_order_id for order_id, _ in sample) == pytest.approx(
        2500, abs=150
    )


def test_cap_baskets_keeps_all_baskets_when_under_limit(spark, odd, odd_folder):
    all_baskets = baskets.build_multi_item_baskets(odd.prior_lines)
    assert to_sorted_rows(queries.cap_baskets(spark, odd_folder)) == to_sorted_rows(
        all_baskets
    )


def test_department_estimates_are_within_sampling_error(spark, medium_folder):
    exact = run_sql(
        """
        SELECT department_id, count(*), avg(reordered)
        FROM prior_lines JOIN products USING (product_id)
        WHERE department_id IS NOT NULL GROUP BY ALL HAVING count(*) >= 1000
        """,
        medium_folder,
    )
    estimated = to_sorted_rows(
        queries.sampled_department_estimates(spark, medium_folder)
    )
    estimates_by_department = {row[0]: row for row in estimated}
    for department_id, line_count, reorder_rate in to_sorted_rows(exact):
        _, sample_size, estimated_lines, estimated_rate = estimates_by_department[
            department_id
        ]
        assert (
            estimated_lines
            == 20 * sample_size
            == pytest.approx(line_count, abs=20 * math.sqrt(line_count))
        )
        assert estimated_rate == pytest.approx(
            reorder_rate, abs=10 / math.sqrt(line_count)
        )


@pytest.mark.parametrize("shop", ["medium", "odd"])
def test_buyer_estimates_are_within_five_percent(spark, request, shop):
    folder = request.getfixturevalue(f"{shop}_folder")
    exact = run_sql(
        """
        SELECT product_id, count(*), count(DISTINCT user_id)
        FROM prior_lines JOIN grocery_orders USING (order_id)
        WHERE product_id IS NOT NULL GROUP BY ALL
        """,
        folder,
    )
    estimated = to_sorted_rows(queries.approx_buyers_per_product(spark, folder))
    for (*actual, estimate), (*expected, buyer_count) in zip(
        estimated, to_sorted_rows(exact), strict=True
    ):
        assert actual == expected
        assert estimate == pytest.approx(buyer_count, rel=0.05)


@pytest.mark.parametrize("shop", ["medium", "odd"])
def test_approx_quantiles_are_observed_values_within_rank_error(request, shop):
    tables = request.getfixturevalue(shop)
    volumes = to_sorted_rows(
        customers.compute_purchase_volume(tables.prior_lines, tables.orders)
    )
    quantiles = to_sorted_rows(
        estimates.approx_customer_quantiles(tables.prior_lines, tables.orders)
    )
    assert len(quantiles) == 3 * len(estimates.PERCENTILES)
    for metric, percentile, user_count, value in quantiles:
        column_index = ["total_items", "avg_basket_size", "reorder_rate"].index(
            metric
        ) + 1
        values = sorted(
            row[column_index] for row in volumes if row[column_index] is not None
        )
        assert user_count == len(values) and value in values
        assert (
            bisect.bisect_left(values, value)
            <= (percentile / 100 + 0.002) * user_count + 1
        )
        assert (
            bisect.bisect_right(values, value)
            >= (percentile / 100 - 0.002) * user_count - 1
        )


def test_frequent_pairs_match_brute_force_counts(spark, medium, medium_folder):
    products_by_order = defaultdict(set)
    for order_id, product_id in to_sorted_rows(
        baskets.select_basket_lines(medium.prior_lines)
    ):
        products_by_order[order_id].add(product_id)
    counts = Counter(
        pair
        for items in products_by_order.values()
        for pair in combinations(sorted(items), 2)
    )
    expected = sorted(
        (*pair, n) for pair, n in counts.items() if 500 * n >= len(products_by_order)
    )
    assert (
        expected
        and to_sorted_rows(queries.approx_frequent_pairs(spark, medium_folder))
        == expected
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.sample_prior_lines,
        queries.cap_baskets,
        queries.sampled_department_estimates,
        queries.approx_buyers_per_product,
        queries.approx_customer_quantiles,
        queries.approx_frequent_pairs,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_folder, query):
    assert to_sorted_rows(query(spark, empty_folder)) == []
