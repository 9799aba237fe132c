"""Product affinity queries: co-purchased products and substitutes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketlab.operators import affinity, itemsets, network
from basketlab.queries.sql_parts import COOCCURRENCE_CTE
from basketlab.recommend import substitutes
from basketlab.sources.tables import GroceryTables


def pair_association_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Mine pairwise association rules (A -> B) with support, confidence and lift."""
    return affinity.mine_association_rules(GroceryTables(spark, folder).prior_lines)


PAIR_ASSOCIATION_RULES_SQL = f"""
WITH {COOCCURRENCE_CTE}
SELECT product_id AS antecedent, other_id AS consequent, baskets AS basket_count,
    baskets / n AS support, baskets / product_baskets AS confidence,
    confidence / (other_baskets / n) AS lift
FROM (SELECT *, (SELECT count(DISTINCT order_id) FROM items) AS n FROM shared)
WHERE baskets > 10
"""


def bought_together_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Return each catalog product's top five "often bought together" items by Jaccard index."""
    tables = GroceryTables(spark, folder)
    return affinity.build_bought_together_lists(tables.prior_lines, tables.products)


BOUGHT_TOGETHER_LISTS_SQL = f"""
WITH {COOCCURRENCE_CTE}
SELECT s.product_id,
    row_number() OVER (
        PARTITION BY s.product_id ORDER BY baskets / either_baskets DESC, other_id
    )::INT AS position,
    other_id AS companion_id, p.product_name AS companion_name, baskets AS shared_baskets,
    baskets / either_baskets AS similarity
FROM shared s JOIN products p ON p.product_id = other_id
WHERE baskets > 10 AND s.product_id IN (SELECT product_id FROM products)
QUALIFY position <= 5
"""


def frequent_product_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Mine frequent itemsets that occur in more than ten baskets and have at least 0.1% support."""
    return itemsets.mine_frequent_itemsets(GroceryTables(spark, folder).prior_lines)


FREQUENT_PRODUCT_SETS_SQL = """
WITH RECURSIVE items AS (
    SELECT DISTINCT order_id, product_id FROM prior_lines WHERE product_id IS NOT NULL
), found AS (
    SELECT order_id, []::BIGINT[] AS product_ids, count(*) OVER () AS basket_count,
        count(*) OVER () AS n
    FROM items GROUP BY order_id
    UNION ALL
    SELECT order_id, list_append(f.product_ids, product_id),
        count(*) OVER (PARTITION BY f.product_ids, product_id) AS holders, n
    FROM found f JOIN items USING (order_id)
    WHERE len(f.product_ids) = 0 OR product_id > f.product_ids[-1]
    QUALIFY holders > 10 AND holders * 1000 >= n
)
SELECT DISTINCT product_ids, len(product_ids)::INT AS set_size, basket_count
FROM found WHERE len(product_ids) > 0
"""


def copurchase_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Find connected components of strong co-purchase edges, for bundling and shelf placement."""
    return network.find_copurchase_groups(GroceryTables(spark, folder).prior_lines)


COPURCHASE_GROUPS_SQL = f"""
WITH RECURSIVE {COOCCURRENCE_CTE}, links AS MATERIALIZED (
    SELECT product_id, other_id FROM shared WHERE baskets > 10 AND 10 * baskets >= either_baskets
), reachable AS (
    SELECT product_id, product_id AS reached FROM own
    UNION
    SELECT r.product_id, l.other_id FROM reachable r JOIN links l ON l.product_id = r.reached
)
SELECT product_id, min(reached) AS group_id, count(*) OVER (PARTITION BY min(reached)) AS group_size
FROM reachable GROUP BY product_id
"""


def copurchase_centrality(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each product's PageRank in the co-purchase graph, to identify anchor products."""
    return network.compute_copurchase_pagerank(GroceryTables(spark, folder).prior_lines)


COPURCHASE_CENTRALITY_SQL = f"""
WITH RECURSIVE {COOCCURRENCE_CTE}, edges AS MATERIALIZED (
    SELECT * FROM together
), ranks AS (
    SELECT 0 AS step, product_id, sum(baskets)::BIGINT AS strength, count(*) OVER () AS n,
        1 / count(*) OVER () AS centrality
    FROM edges GROUP BY product_id
    UNION ALL
    SELECT step + 1, other_id, sum(baskets)::BIGINT, n,
        0.15::DOUBLE / n + 0.85 * sum(centrality * baskets / strength)
    FROM ranks JOIN edges USING (product_id) WHERE step < 20 GROUP BY step, other_id, n
)
SELECT product_id, strength, centrality FROM ranks WHERE step = 20
"""


def substitute_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return up to five same-department substitutes to offer when a product is out of stock."""
    tables = GroceryTables(spark, folder)
    return substitutes.find_substitute_products(tables.prior_lines, tables.products)


def till_substitute_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return substitutes learned from in-store receipts, where shoppers choose at the shelf."""
    tables = GroceryTables(spark, folder)
    receipt_lines = tables.till_lines.withColumnRenamed("receipt_id", "order_id")
    return substitutes.find_substitute_products(receipt_lines, tables.products)
