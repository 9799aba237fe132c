"""Test that streaming results match batch results after late data, restarts and batch replays."""

import random

import pytest
from pyspark.errors import StreamingQueryException

from basketlab.operators.features import user_features, user_product_history
from basketlab.operators.pairs import count_product_pairs
from basketlab.operators.products import aggregate_product_sales, product_stats
from basketlab.sources.feature_store import FeatureStore
from basketlab.sources.paths import StoragePath
from basketlab.streaming import features, pairs
from basketlab.streaming.runtime import STATE_STORE_CONF, StreamSink, read_file_stream
from tests import shops
from tests.compare import assert_same_table, to_sorted_rows


@pytest.fixture
def replay(spark, tmp_path, monkeypatch):
    """Stream a shuffled table in three micro-batches, crashing while the second is committed."""
    original_touch = StoragePath.touch

    def run(table_name, job, *static_inputs, crash_after_commit=True):
        rows = list(shops.make_edge_case_shop()[table_name])
        random.Random(9).shuffle(rows)

        def write_batch_and_run(batch_id):
            shops.write_table(
                tmp_path / "inbox" / f"{batch_id}.parquet",
                table_name,
                rows[batch_id::3],
            )
            stream = read_file_stream(
                spark, f"{tmp_path}/inbox", table_name, files_per_batch=1
            )
            return job(
                stream, *static_inputs, StreamSink(f"{tmp_path}/output")
            ).result()

        def failing_touch(marker):
            if crash_after_commit:
                original_touch(marker)
            raise OSError("storage went away")

        assert not write_batch_and_run(0).isEmpty()
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="away"
        ):
            patch.setattr(StoragePath, "touch", failing_touch)
            write_batch_and_run(1)
        return write_batch_and_run(2)

    return run


@pytest.mark.parametrize("marked", [False, True])
def test_product_stats_match_batch(replay, odd, marked):
    result_df = replay(
        "prior_lines", features.maintain_product_stats, crash_after_commit=marked
    )
    assert_same_table(
        result_df, product_stats(aggregate_product_sales(odd.prior_lines))
    )


def test_user_product_history_matches_batch(replay, odd):
    result_df = replay(
        "prior_lines", features.maintain_user_product_history, odd.orders
    )
    assert_same_table(result_df, user_product_history(odd.prior_lines, odd.orders))


def test_user_features_match_batch(replay, odd):
    result_df = replay("grocery_orders", features.maintain_user_features)
    assert_same_table(result_df, user_features(odd.orders))


def test_pair_counts_match_batch(replay, odd):
    result_df = replay("prior_lines", pairs.maintain_pair_counts)
    assert_same_table(result_df, count_product_pairs(odd.prior_lines))


def test_active_stream_is_readable_and_does_not_leak_session_conf(spark, tmp_path):
    shops.write_table(tmp_path / "inbox" / "0.parquet", "prior_lines", [(1, 7, 1, 1)])
    lines = read_file_stream(spark, f"{tmp_path}/inbox", "prior_lines")
    stream = features.maintain_product_stats(
        lines, StreamSink(f"{tmp_path}/output", "1 second")
    )
    try:
        stream.query.processAllAvailable()
        assert to_sorted_rows(stream.read()) == [(7, 1, 1, 1.0)]
        assert stream.query.isActive
    finally:
        stream.query.stop()
    assert all(spark.conf.get(key, None) is None for key in STATE_STORE_CONF)


def test_feature_store_reads_streamed_history(spark, tiny, tmp_path):
    store = FeatureStore(spark, f"{tmp_path}/features")
    for stream_id in (0, 1):
        rows = shops.TINY_SHOP["prior_lines"][stream_id::2]
        shops.write_table(
            tmp_path / f"inbox{stream_id}" / "0.parquet", "prior_lines", rows
        )
        lines = read_file_stream(spark, f"{tmp_path}/inbox{stream_id}", "prior_lines")
        sink = StreamSink(
            f"{tmp_path}/stream{stream_id}", table=store.path("user_product_history")
        )
        features.maintain_user_product_history(lines, tiny.orders, sink).result()
    expected = user_product_history(tiny.prior_lines, tiny.orders)
    assert_same_table(store.read("user_product_history"), expected)
