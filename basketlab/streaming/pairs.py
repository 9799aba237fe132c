"""Streaming product co-occurrence counts that allow an order's lines to arrive arbitrarily late."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import LongType

from basketlab.operators.baskets import select_basket_lines
from basketlab.operators.pairs import PAIR_COLUMNS, count_product_pairs
from basketlab.plans.staging import materialize
from basketlab.schemas import build_schema
from basketlab.sources.batch_tables import AppendTable, KeyedTable
from basketlab.sources.buckets import KeyFilter
from basketlab.streaming.runtime import StreamSink, StreamingTable, start_stream

_PAIR_COUNTS_SCHEMA = build_schema(
    product_a=LongType(), product_b=LongType(), pair_count=LongType()
)


def maintain_pair_counts(lines: DataFrame, destination: StreamSink) -> StreamingTable:
    """Update product pair counts from a stream of order lines.

    An order can receive new lines at any time, so processed lines are retained. They are stored in
    a two-column table rather than keyed state, where one task would have to hold an entire large
    order. Each micro-batch reads only its orders' buckets and counts only the new pairs.
    """
    spark = lines.sparkSession
    basket_lines_df = select_basket_lines(lines)
    counts_table = KeyedTable(
        spark,
        destination.table_folder,
        _PAIR_COUNTS_SCHEMA,
        PAIR_COLUMNS,
        bucket_key=PAIR_COLUMNS[0],
    )
    seen_lines_table = AppendTable(
        spark, f"{destination.folder}/seen_lines", basket_lines_df.schema, "order_id"
    )

    def apply_batch(batch_df: DataFrame, batch_name: str) -> bool:
        if not counts_table.has(batch_name):
            order_ids_df = materialize(batch_df.select("order_id").distinct(), spark)
            seen_lines_df = materialize(
                seen_lines_table.read(KeyFilter(order_ids_df, ["order_id"]))
            )
            counts_table.add(count_product_pairs(batch_df, seen_lines_df), batch_name)
        # Append the lines last, so a retried batch never reads its own lines as already counted.
        return seen_lines_table.append(batch_df, batch_name)

    return StreamingTable(
        start_stream(basket_lines_df, "append", apply_batch, destination),
        counts_table.read,
    )
