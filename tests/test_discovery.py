"""Test latent factors and product substitutes using brute-force references and synthetic data."""

import random
from collections import defaultdict

import numpy as np
import pytest

from basketlab.modeling.factors import top_k_by_dot_product, factorize
from basketlab.operators.purchases import join_lines_with_users
from basketlab.queries import affinity
from basketlab.recommend.substitutes import find_substitute_products
from basketlab.schemas import PRODUCTS
from basketlab.sources.tables import GroceryTables
from tests.compare import to_sorted_rows


def collect_catalog_purchases(tables):
    catalog_lines = tables.prior_lines.join(tables.products, "product_id")
    return to_sorted_rows(
        join_lines_with_users(catalog_lines, tables.orders).select(
            "user_id", "product_id"
        )
    )


def group_products_by_user(purchases):
    products_by_user = defaultdict(set)
    for user_id, product_id in purchases:
        products_by_user[user_id].add(product_id)
    return products_by_user


def test_factorize_is_exact_for_low_rank_matrix(spark):
    matrix = np.random.default_rng(1).integers(1, 9, (20, 4)).astype(float)
    entries = [
        (2**40 + row, -column, float(x)) for (row, column), x in np.ndenumerate(matrix)
    ]
    factors = factorize(
        spark.createDataFrame(entries, "row long, column long, strength double"), 6
    )
    row_factors, column_factors = (
        np.array([vector for _, vector in to_sorted_rows(df)]) for df in factors
    )

    row_norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    assert row_factors @ row_factors.T == pytest.approx(
        matrix @ matrix.T / (row_norms @ row_norms.T) ** 2
    )
    singular_values = np.linalg.svd(matrix / row_norms, compute_uv=False)
    assert sorted(np.linalg.norm(column_factors, axis=0)) == pytest.approx(
        [0, 0, *singular_values[::-1]]
    )


def test_factorize_does_not_recompute_input_on_each_pass(spark):
    entries = spark.range(600).selectExpr(
        "id div 6 AS row", "id % 17 AS column", "1D AS strength"
    )
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    row_factors, column_factors = factorize(
        entries.mapInArrow(count_rows, entries.schema), rank=2, passes=2
    )
    assert (row_factors.count(), column_factors.count()) == (100, 17)
    assert 600 <= rows_read.value <= 2 * 600


@pytest.mark.parametrize("block_size", [4, 1000])
def test_top_k_by_dot_product_matches_brute_force(spark, block_size):
    rng = random.Random(6)
    queries, candidates = (
        [
            (n % num_pools, 2**60 + n, [float(rng.randint(-2, 2)) for _ in range(3)])
            for n in range(30)
        ]
        for num_pools in (3, 2)
    )
    exclusions = [
        (pool, query_id, candidate_id)
        for pool, query_id, _ in queries[:20]
        for _, candidate_id, _ in rng.sample(candidates, rng.choice([5, 27, 30]))
    ]
    expected = []
    for pool, query_id, query_vector in queries:
        ranked = sorted(
            (-np.dot(query_vector, vector), candidate_id)
            for candidate_pool, candidate_id, vector in candidates
            if candidate_pool == pool
            and (pool, query_id, candidate_id) not in exclusions
        )
        expected += [
            (query_id, candidate_id, -neg_score, n)
            for n, (neg_score, candidate_id) in enumerate(ranked[:3], 1)
        ]
    result = top_k_by_dot_product(
        spark.createDataFrame(
            queries, "pool int, seeker_id long, vector array<double>"
        ),
        spark.createDataFrame(
            candidates, "pool int, offer_id long, vector array<double>"
        ),
        spark.createDataFrame(exclusions, "pool int, seeker_id long, offer_id long"),
        k=3,
        block_size=block_size,
    )
    assert to_sorted_rows(result) == sorted(expected)


def test_substitutes_include_competing_brands_and_exclude_complements(spark):
    # Each order is a meal: one of two brands, a same-department complement and three other products.
    rng, lines = random.Random(8), []
    for order_id in range(1500):
        meal_offset = 10 * rng.randrange(6)
        lines += [
            (order_id, meal_offset + n)
            for n in (rng.randint(0, 1), 2, *rng.sample(range(3, 10), 3))
        ]
    products = [(n, f"product {n}", 1, 1 if n % 10 <= 2 else None) for n in range(60)]
    result = find_substitute_products(
        spark.createDataFrame(lines, "order_id long, product_id long"),
        spark.createDataFrame(products, PRODUCTS),
    ).collect()
    brand_rows = [row for row in result if row.product_id % 10 <= 1]
    top_substitutes = {
        row.product_id: row.substitute_id for row in brand_rows if row.position == 1
    }
    assert top_substitutes == {n: n ^ 1 for n in range(60) if n % 10 <= 1}
    assert all(
        row.shared_baskets == 0 and row.substitute_id % 10 <= 2 for row in result
    )


def test_substitutes_exclude_rare_complements(spark):
    # A rare complement in the same department co-occurs with the same products as the two brands.
    rng, lines = random.Random(9), []
    for order_id in range(3000):
        meal_offset = 10 * rng.randrange(6)
        complement = [2] if rng.random() < 0.06 else []
        items = (rng.randint(0, 1), *complement, *rng.sample(range(3, 10), 3))
        lines += [(order_id, meal_offset + n) for n in items]
    products = [(n, f"product {n}", 1, 1 if n % 10 <= 2 else None) for n in range(60)]
    result = find_substitute_products(
        spark.createDataFrame(lines, "order_id long, product_id long"),
        spark.createDataFrame(products, PRODUCTS),
    ).where("product_id % 10 <= 1 AND product_id div 10 = substitute_id div 10")
    actual = to_sorted_rows(result.select("product_id", "position", "substitute_id"))
    assert actual == [(n, 1, n ^ 1) for n in range(60) if n % 10 <= 1]


def test_till_substitutes_rarely_share_a_basket(spark, medium_folder):
    result = affinity.till_substitute_products(spark, medium_folder).toPandas()
    assert result.product_id.nunique() > 1000 and result.shared_baskets.median() == 0


@pytest.mark.parametrize("shop", ["empty", "odd"])
def test_substitutes_are_other_catalog_products_in_same_department(
    spark, request, shop
):
    folder = request.getfixturevalue(f"{shop}_folder")
    department_by_product = {
        row[0]: row[3] for row in to_sorted_rows(GroceryTables(spark, folder).products)
    }
    result = affinity.substitute_products(spark, folder).collect()
    assert bool(result) == bool(department_by_product)
    for row in result:
        assert row.product_id != row.substitute_id and 0 < row.similarity <= 1.000001
        assert (
            department_by_product[row.product_id]
            == department_by_product[row.substitute_id]
            is not None
        )
