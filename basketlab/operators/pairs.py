"""Co-occurrence counts for products bought in the same order.

The counts are the order-by-product matrix multiplied by its transpose, computed in blocks of
bounded size. Each task aggregates pairs as it generates them, so only partial counts are stored
and shuffled, never individual pairs.

* An order with at most ``max_block`` lines is a single block.
* A larger order is first reduced to one row per product, which collapses any number of duplicate
  lines. Its products are then hashed into tiles, each pair of tiles forms a block, and the blocks
  are distributed across tasks. The order is counted in full without being collected in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlab.operators.baskets import (
    MAX_BLOCK_SIZE,
    select_basket_lines,
    split_by_basket_size,
)
from basketlab.operators.products import REPORT_ROW_LIMIT
from basketlab.operators.summaries import LineSummary
from basketlab.plans.joins import join_lookup, join_summary
from basketlab.plans.ranking import get_top_k
from basketlab.plans.sizing import compute_task_count
from basketlab.plans.staging import materialize

PAIR_COLUMNS = ["product_a", "product_b"]

_PAIRS_PER_TASK = 20_000_000


def count_product_pairs(
    lines: DataFrame,
    counted: DataFrame | None = None,
    max_block: int = MAX_BLOCK_SIZE,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Count pairs of lines in the same order as ``pair_count``, with ``product_a <= product_b``.

    Duplicate lines count separately: products 1, 1, 2 give (1, 1) once and (1, 2) twice. If
    ``counted`` holds previously processed lines of the same orders, the result is the increment
    contributed by ``lines``. Pass precomputed basket ``sizes`` to avoid a scan.
    """
    items = select_basket_lines(lines).withColumn("is_old", F.lit(False))
    if counted is not None:
        items = items.unionByName(
            select_basket_lines(counted).withColumn("is_old", F.lit(True))
        )
    small_baskets, large_baskets = split_by_basket_size(items, max_block, sizes)
    is_old = F.col("is_old")

    blocks = small_baskets.groupBy("order_id").agg(
        F.collect_list(F.when(~is_old, F.col("product_id"))).alias("new"),
        F.collect_list(F.when(is_old, F.col("product_id"))).alias("old"),
    )
    blocks = blocks.withColumn("block", F.concat("new", "old"))
    weighted_pairs = _pair_within_blocks(blocks, leaders="new", with_itself=False)
    if large_baskets is not None:
        quantities = large_baskets.groupBy("order_id", "product_id").agg(
            F.count("*").alias("lines"), F.count_if(is_old).alias("old_lines")
        )
        pair_count_delta = _line_pair_count("lines") - _line_pair_count("old_lines")
        weighted_pairs = weighted_pairs.unionByName(
            _pair_across_tiles(quantities, pair_count_delta, max_block)
        )
    return weighted_pairs.groupBy(*PAIR_COLUMNS).agg(
        F.sum("weight").alias("pair_count")
    )


def count_shared_baskets(
    lines: DataFrame,
    at_least: int,
    max_block: int = MAX_BLOCK_SIZE,
    summary: LineSummary | None = None,
) -> DataFrame:
    """Count ``baskets`` per pair ``product_a <= product_b``, dropping counts below ``at_least``.

    Duplicate lines are ignored. A product paired with itself gives that product's basket count.
    The lines are scanned once to build ``summary``, unless it is provided, and once for the pairs.
    """
    items = select_basket_lines(lines)
    summary = summary or LineSummary.of(select_basket_lines(lines))
    if at_least > 1:
        items = join_lookup(
            items, summary.common_products(at_least), "product_id", "left_semi"
        )
    small_baskets, large_baskets = split_by_basket_size(
        items, max_block, summary.per_order
    )

    blocks = small_baskets.groupBy("order_id").agg(
        F.collect_set("product_id").alias("block")
    )
    weighted_pairs = _pair_within_blocks(blocks, leaders="block", with_itself=True)
    if large_baskets is not None:
        weighted_pairs = weighted_pairs.unionByName(
            _pair_across_tiles(large_baskets.distinct(), F.lit(1), max_block)
        )
    counts = weighted_pairs.groupBy(*PAIR_COLUMNS).agg(F.sum("weight").alias("baskets"))
    return counts.filter(F.col("baskets") >= at_least)


def top_product_pairs(
    lines: DataFrame,
    products: DataFrame,
    k: int = REPORT_ROW_LIMIT,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Return the top ``k`` pairs from :func:`count_product_pairs` with names (null if unknown)."""
    top_pairs = get_top_k(
        count_product_pairs(lines, sizes=sizes),
        [F.desc("pair_count"), *PAIR_COLUMNS],
        k,
    )
    product_names = products.select("product_id", "product_name")
    return (
        top_pairs.join(product_names.toDF("product_a", "name_a"), "product_a", "left")
        .join(product_names.toDF("product_b", "name_b"), "product_b", "left")
        .select("position", *PAIR_COLUMNS, "name_a", "name_b", "pair_count")
    )


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Emit each pair in both directions as ``product_id`` and ``other_id``, dropping self-pairs."""
    a, b = F.col("product_a"), F.col("product_b")
    directions = F.array(
        F.struct(a.alias("product_id"), b.alias("other_id")),
        F.struct(b.alias("product_id"), a.alias("other_id")),
    )
    return pairs.filter(a != b).select(F.inline(directions), "*").drop(*PAIR_COLUMNS)


def _pair_within_blocks(
    blocks: DataFrame, leaders: str, with_itself: bool
) -> DataFrame:
    """Pair each element of ``leaders``, a prefix of the ``block`` array, with all later elements."""
    slice_start = F.col("index") + (1 if with_itself else 2)
    return (
        blocks.select("block", F.posexplode(leaders).alias("index", "a"))
        .select(
            "a", F.explode(F.slice("block", slice_start, F.size("block"))).alias("b")
        )
        .select(*_weighted_pair(F.col("a"), F.col("b"), F.lit(1)))
    )


def _pair_across_tiles(items: DataFrame, weight: Column, tile_size: int) -> DataFrame:
    """Generate weighted pairs within each order using a tiled self-join.

    ``items`` has one row per order and product. ``weight`` can reference the two paired rows as
    the structs ``a`` and ``b``.
    """
    items = materialize(items).withColumn("entry", F.struct("*"))
    basket_sizes = items.groupBy("order_id").agg(F.count("*").alias("width"))
    estimated_pairs = basket_sizes.agg(F.sum(F.pow("width", 2)) / 2).first()[0]
    num_partitions = compute_task_count(
        items.sparkSession, estimated_pairs, _PAIRS_PER_TASK
    )

    last_tile = F.ceil(F.col("width") / tile_size) - 1
    tile = F.pmod(F.xxhash64("product_id"), last_tile + 1)
    items_with_size = join_summary(items, basket_sizes, "order_id")
    join_keys = ["order_id", "tile_a", "tile_b"]
    left = items_with_size.select(
        "order_id", tile, F.explode(F.sequence(tile, last_tile)), "entry"
    )
    right = items_with_size.select(
        "order_id", F.explode(F.sequence(F.lit(0), tile)), tile, "entry"
    )

    a = F.col("a.product_id")
    b = F.col("b.product_id")
    return (
        left.toDF(*join_keys, "a")
        .repartition(num_partitions, *join_keys)
        .join(
            right.toDF(*join_keys, "b")
            .repartition(num_partitions, *join_keys)
            .hint("merge"),
            join_keys,
        )
        .filter(((F.col("tile_a") != F.col("tile_b")) | (a <= b)) & (weight > 0))
        .select(*_weighted_pair(a, b, weight))
    )


def _line_pair_count(quantity_col: str) -> Column:
    """Return the number of line pairs formed by ``a`` and ``b``, which may be the same product."""
    quantity_a = F.col("a")[quantity_col]
    quantity_b = F.col("b")[quantity_col]
    is_same_product = F.col("a.product_id") == F.col("b.product_id")
    return F.when(
        is_same_product, F.shiftright(quantity_a * (quantity_a - 1), 1)
    ).otherwise(quantity_a * quantity_b)


def _weighted_pair(a: Column, b: Column, weight: Column) -> list[Column]:
    return [
        F.least(a, b).alias("product_a"),
        F.greatest(a, b).alias("product_b"),
        weight.cast("long").alias("weight"),
    ]
