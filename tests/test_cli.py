"""End-to-end tests that run the CLI commands in the order an operator would."""

import json

import pytest

from basketlab.cli import main
from basketlab.jobs.loading import EXPORT_FILES
from basketlab.sources.feature_store import FeatureStore
from tests import shops
from tests.compare import to_sorted_rows

SMALL_MODEL_ARGS = ["--trees", "2", "--partitions", "1"]
# Synthetic order file: order 202 is reassigned to a new user, and the last line is malformed.
DELIVERED_FILE_ROWS = shops.make_order_file_rows(
    {1: [shops.ORDERS_CSV_HEADER, "202,4,prior,1,0,11,", "201,x,prior,1,0,0,"]}
)
PLUM_ORDER_LINES = [(103, 6, cart_position, 1) for cart_position in range(2, 10)]


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that points each named option to its own folder and returns stdout."""
    shops.write_shop(
        tmp_path / "tables", {**shops.TINY_SHOP, "order_files": DELIVERED_FILE_ROWS}
    )
    shops.write_table(tmp_path / "lines" / "0.parquet", "prior_lines", PLUM_ORDER_LINES)

    def run_command(command, path_options, *extra_args):
        path_args = [
            arg
            for name in path_options.split()
            for arg in (f"--{name}", f"{tmp_path}/{name}")
        ]
        main([command, *path_args, *extra_args])
        return capsys.readouterr().out

    return run_command


def parse_json_lines(stdout):
    return [json.loads(line) for line in stdout.splitlines()]


def test_explore_evaluate_and_compare_print_reports(tmp_path, run):
    assert "top_product_pairs" in run("explore", "tables output", "--sample")
    run("features", "tables features")
    stdout = run(
        "evaluate",
        "tables features",
        "--output",
        f"{tmp_path}/evaluation",
        *SMALL_MODEL_ARGS,
    )
    assert "macro avg" in stdout
    stdout = run(
        "compare",
        "tables features",
        "--output",
        f"{tmp_path}/comparison",
        *SMALL_MODEL_ARGS,
    )
    assert "holdout" in stdout


def test_merged_orders_update_features_and_new_lines_update_lookups(
    spark, tmp_path, run
):
    store = FeatureStore(spark, f"{tmp_path}/features")
    run("merge-orders", "tables output")
    run("features", "tables features")
    assert to_sorted_rows(store.read("user_product_history").filter("user_id = 4")) == [
        (4, 5, 1, 1)
    ]

    run("train", "tables features model", *SMALL_MODEL_ARGS)
    run("refresh-history", "tables features lines", "--batch", "plums")
    assert (
        parse_json_lines(run("lookup", "tables features model", "--users", "1"))[0][
            "top"
        ][0]
        == "Plum"
    )

    merged = to_sorted_rows(store.read("user_product_history"))
    run("features", "tables features")
    run("refresh-history", "tables features lines", "--batch", "plums")
    assert (
        to_sorted_rows(store.read("user_product_history")) == merged
        and (1, 6, 8, 3) in merged
    )


def test_error_message_names_missing_option(capsys):
    with pytest.raises(SystemExit):
        main(["explore", "--tables", "somewhere"])
    assert "--output" in capsys.readouterr().err
