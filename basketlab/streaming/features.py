"""Streaming updates to the feature tables, using the same aggregations as the batch jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlab.jobs.history import IncrementalHistoryTable
from basketlab.operators.features import MEDIAN_GAP_COL, user_aggregates
from basketlab.operators.orders import GAP_COL, filter_known_orders
from basketlab.operators.products import aggregate_product_sales, product_stats
from basketlab.schemas import USER_FEATURES
from basketlab.streaming.runtime import (
    StreamSink,
    StreamingTable,
    start_stream,
    upsert_changes,
)


def maintain_product_stats(lines: DataFrame, destination: StreamSink) -> StreamingTable:
    """Update per-product purchase counts and reorder probability from a stream of order lines."""
    return upsert_changes(
        product_stats(aggregate_product_sales(lines)), "product_id", destination
    )


def maintain_user_product_history(
    lines: DataFrame, orders: DataFrame, destination: StreamSink
) -> StreamingTable:
    """Update the user-product history from a stream of lines whose ``orders`` are already stored.

    The history is too large to duplicate in the state store, so micro-batches are merged into the
    :class:`IncrementalHistoryTable` in the destination's table folder. That folder may already
    contain a history exported or initialized by a batch job.
    """
    history_table = IncrementalHistoryTable(
        lines.sparkSession, destination.table_folder
    )

    def apply_batch(batch_df: DataFrame, batch_name: str) -> bool:
        return history_table.merge(batch_df, orders, batch_name)

    query = start_stream(lines, "append", apply_batch, destination)
    return StreamingTable(query, lambda: history_table.read().drop("change"))


def maintain_user_features(
    orders: DataFrame, destination: StreamSink
) -> StreamingTable:
    """Update the user features from a stream of orders, which may arrive out of order.

    Per-user state is a few totals plus, for the exact median, one counter per distinct gap between
    orders. With gaps in whole days, the state stays small however many orders a user places.
    """
    features_df = (
        filter_known_orders(orders)
        .groupBy("user_id")
        .agg(*user_aggregates(), F.median(GAP_COL).alias(MEDIAN_GAP_COL))
    )
    return upsert_changes(
        features_df.select(USER_FEATURES.names), "user_id", destination
    )
