"""Test pair counts, frequent itemsets and graph algorithms against brute-force results."""

import random
from collections import Counter, defaultdict
from itertools import combinations, combinations_with_replacement

import pytest
from pyspark.sql import functions as F

from basketlab.operators import baskets, itemsets, network, pairs
from tests.compare import to_sorted_rows

BLOCK_SIZES = [3, baskets.MAX_BLOCK_SIZE]


def group_into_baskets(lines):
    products_by_order = defaultdict(list)
    for order_id, product_id in to_sorted_rows(baskets.select_basket_lines(lines)):
        products_by_order[order_id].append(product_id)
    return products_by_order


def line_pairs(lines):
    return Counter(
        pair
        for ids in group_into_baskets(lines).values()
        for pair in combinations(ids, 2)
    )


def counts_to_rows(counts):
    return sorted((*key, count) for key, count in counts.items())


@pytest.mark.parametrize("max_block", BLOCK_SIZES)
def test_pair_counts_are_independent_of_block_size(odd, max_block):
    counts = pairs.count_product_pairs(odd.prior_lines, max_block=max_block)
    assert to_sorted_rows(counts) == counts_to_rows(line_pairs(odd.prior_lines))


@pytest.mark.parametrize("max_block", BLOCK_SIZES)
def test_incremental_pair_counts_include_only_new_pairs(odd, max_block):
    is_new = F.hash(*odd.prior_lines.columns) % 3 == 0
    new_lines = odd.prior_lines.filter(is_new)
    old_lines = odd.prior_lines.filter(~is_new)
    delta_df = pairs.count_product_pairs(
        new_lines, counted=old_lines, max_block=max_block
    )
    assert to_sorted_rows(delta_df) == counts_to_rows(
        line_pairs(odd.prior_lines) - line_pairs(old_lines)
    )


@pytest.mark.parametrize("max_block", BLOCK_SIZES)
def test_shared_basket_counts_ignore_duplicates_and_include_self_pairs(odd, max_block):
    expected = Counter(
        pair
        for ids in group_into_baskets(odd.prior_lines).values()
        for pair in combinations_with_replacement(sorted(set(ids)), 2)
    )
    counts = pairs.count_shared_baskets(odd.prior_lines, 4, max_block)
    assert to_sorted_rows(counts) == [
        row for row in counts_to_rows(expected) if row[2] >= 4
    ]


@pytest.mark.parametrize("max_block", BLOCK_SIZES)
def test_baskets_are_complete_regardless_of_size(odd, max_block):
    expected = [
        basket
        for basket in group_into_baskets(odd.prior_lines).items()
        if len(basket[1]) > 1
    ]
    assert (
        to_sorted_rows(
            baskets.build_multi_item_baskets(odd.prior_lines, max_block=max_block)
        )
        == expected
    )


def test_counts_all_pairs_in_million_line_order(spark):
    lines = spark.range(1_000_000).select(
        F.lit(1).alias("order_id"), (F.col("id") % 1000).alias("product_id")
    )
    totals = pairs.count_product_pairs(lines).agg(F.count("*"), F.sum("pair_count"))
    assert to_sorted_rows(totals) == [(1000 * 1001 // 2, 1_000_000 * 999_999 // 2)]


def test_mines_frequent_itemsets_of_all_sizes(spark):
    rng = random.Random(3)
    transactions = [rng.choices(range(9), k=rng.randint(1, 14)) for _ in range(100)]
    rows = [
        (order, product)
        for order, ids in enumerate(transactions)
        for product in [*ids, None]
    ]
    counts = Counter(
        subset
        for ids in transactions
        for size in range(1, 10)
        for subset in combinations(sorted(set(ids)), size)
    )
    expected = sorted(
        (list(ids), len(ids), n) for ids, n in counts.items() if n * 11 >= 100
    )
    assert max(size for _, size, _ in expected) >= 5

    lines = spark.createDataFrame(rows, "order_id long, product_id long")
    assert (
        to_sorted_rows(itemsets.mine_frequent_itemsets(lines, one_in=11, more_than=2))
        == expected
    )


def test_connected_components_handles_long_chains_and_star_graphs(spark):
    chain = random.Random(4).sample(range(100), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((900, leaf) for leaf in range(200, 220)),
        (7000, 7000),
    ]
    components_df = network.connected_components(
        spark.createDataFrame(edges, "a long, b long")
    )
    expected = [(node, min(chain)) for node in sorted(chain)[1:]]
    expected += [(node, 200) for node in (*range(201, 220), 900)]
    assert to_sorted_rows(components_df) == expected
