"""Queries on basket sizes, basket contents and product pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketlab.operators import baskets, pairs
from basketlab.queries.sql_parts import BASKET_SIZES_CTE, LINE_PAIRS_CTE
from basketlab.sources.tables import GroceryTables


def basket_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of products in each prior order."""
    return baskets.compute_basket_sizes(GroceryTables(spark, folder).prior_lines)


BASKET_SIZES_SQL = f"WITH {BASKET_SIZES_CTE} SELECT * FROM sizes"


def basket_size_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Return a histogram of basket sizes with up to 50 equal-width bins, plus the mean size."""
    size_distribution = baskets.basket_size_distribution(
        GroceryTables(spark, folder).prior_lines
    )
    return baskets.basket_size_histogram(size_distribution)


BASKET_SIZE_HISTOGRAM_SQL = f"""
WITH {BASKET_SIZES_CTE}, summary AS (
    SELECT least(greatest(max(basket_size), 1), 50) AS b, avg(basket_size) AS mean_size,
        if(min(basket_size) = max(basket_size), 0.5, 0)::DOUBLE AS margin,
        min(basket_size) - margin AS lo, max(basket_size) + margin AS hi
    FROM sizes HAVING count(*) > 0
)
SELECT bin, lo + bin * (hi - lo) / b AS bin_start, lo + (bin + 1) * (hi - lo) / b AS bin_end,
    (SELECT count(*) FROM sizes WHERE least(floor((basket_size - lo) * b / (hi - lo)), b - 1) = bin)
        AS order_count,
    mean_size
FROM (SELECT *, unnest(range(b))::INT AS bin FROM summary)
"""


def basket_size_density(spark: SparkSession, folder: str) -> DataFrame:
    """Return a kernel density estimate of basket sizes, scaled to overlay the histogram."""
    size_distribution = baskets.basket_size_distribution(
        GroceryTables(spark, folder).prior_lines
    )
    return baskets.basket_size_density(size_distribution)


BASKET_SIZE_DENSITY_SQL = f"""
WITH {BASKET_SIZES_CTE}, summary AS (
    SELECT min(basket_size) AS lo, max(basket_size) AS hi,
        stddev_samp(basket_size) * pow(count(*), -0.2) AS h, (hi - lo) / least(hi, 50) AS w
    FROM sizes HAVING hi > lo
), curve AS (
    SELECT point, lo + point * (hi - lo) / 199 AS x, h, w
    FROM (SELECT *, unnest(range(200))::INT AS point FROM summary)
), heights AS (
    SELECT point, x,
        w / h * (SELECT sum(exp(-pow((x - basket_size) / h, 2) / 2)) FROM sizes) / sqrt(2 * pi())
            AS height
    FROM curve
)
SELECT point, x, if(height < 1e-12, 0, height) AS height FROM heights
"""


def multi_item_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return the lines of prior orders that have at least two lines."""
    return baskets.filter_multi_item_lines(GroceryTables(spark, folder).prior_lines)


MULTI_ITEM_LINES_SQL = """
SELECT * FROM prior_lines QUALIFY count(*) OVER (PARTITION BY order_id) >= 2
"""


def multi_item_baskets(spark: SparkSession, folder: str) -> DataFrame:
    """Return a sorted array of product IDs for each prior order with at least two products."""
    return baskets.build_multi_item_baskets(GroceryTables(spark, folder).prior_lines)


MULTI_ITEM_BASKETS_SQL = """
SELECT order_id, list(product_id ORDER BY product_id) AS product_ids
FROM prior_lines WHERE product_id IS NOT NULL GROUP BY ALL HAVING count(*) >= 2
"""


def product_pair_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count how often each pair of products was bought in the same order."""
    return pairs.count_product_pairs(GroceryTables(spark, folder).prior_lines)


PRODUCT_PAIR_COUNTS_SQL = f"WITH {LINE_PAIRS_CTE} SELECT * FROM line_pairs"


def top_product_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 15 most frequently co-purchased product pairs, with product names."""
    tables = GroceryTables(spark, folder)
    return pairs.top_product_pairs(tables.prior_lines, tables.products)


TOP_PRODUCT_PAIRS_SQL = f"""
WITH {LINE_PAIRS_CTE}
SELECT row_number() OVER (ORDER BY pair_count DESC, product_a, product_b)::INT AS position,
    product_a, product_b, a.product_name AS name_a, b.product_name AS name_b, pair_count
FROM line_pairs
LEFT JOIN products a ON a.product_id = product_a
LEFT JOIN products b ON b.product_id = product_b
ORDER BY 1 LIMIT 15
"""
