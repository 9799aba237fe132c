"""Deterministic sampling for cheap exploration. Other operators sample only if their name says so."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlab.functions.draws import DEFAULT_SEED, uniform
from basketlab.operators.baskets import compute_basket_sizes
from basketlab.plans.exact_draw import among_drawn
from basketlab.plans.joins import join_lookup
from basketlab.plans.sizing import repartition_by_keys
from basketlab.plans.staging import materialize

LINE_SAMPLE_RATE = 0.05
MAX_SAMPLED_BASKETS = 50_000

_COPIES_PER_CHUNK = 65_536


def sample_lines(
    lines: DataFrame,
    rate: float = LINE_SAMPLE_RATE,
    seed: int = DEFAULT_SEED,
    draw_per_copy: bool = False,
) -> DataFrame:
    """Sample each line with probability ``rate``. Baskets are not kept intact.

    Sampling is a filter on each row's values during the scan, so exact duplicates are kept or
    dropped together. If duplicates are common enough to skew the sample, set ``draw_per_copy`` to
    number them and sample each independently, at the cost of shuffling the table.
    """
    candidates = _number_duplicates(lines) if draw_per_copy else lines
    return candidates.filter(
        uniform("line sample", candidates.columns, seed) < rate
    ).select(lines.columns)


def sample_baskets(
    lines: DataFrame, max_baskets: int = MAX_SAMPLED_BASKETS, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the lines of ``max_baskets`` uniformly sampled multi-item baskets, or all if fewer."""
    eligible_orders = materialize(
        compute_basket_sizes(lines).filter(F.col("basket_size") >= 2).select("order_id")
    )
    sampled_orders = eligible_orders.filter(
        among_drawn(eligible_orders, ["order_id"], max_baskets, "basket draw", seed)
    )
    return join_lookup(lines, materialize(sampled_orders), "order_id", "left_semi")


def _number_duplicates(lines: DataFrame) -> DataFrame:
    """Number duplicate rows as ``copy_no`` by counting them, then exploding chunks in parallel."""
    chunk_starts = F.sequence(F.lit(1), "count", F.lit(_COPIES_PER_CHUNK))
    chunks = (
        lines.groupBy(*lines.columns)
        .count()
        .withColumn("first", F.explode(chunk_starts))
    )
    chunk_end = F.least("count", F.col("first") + _COPIES_PER_CHUNK - 1)
    return repartition_by_keys(chunks, *lines.columns, "first").select(
        *lines.columns, F.explode(F.sequence("first", chunk_end)).alias("copy_no")
    )
