"""Run the jobs from the command line."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlab.jobs import (
    deliveries,
    exploration,
    features,
    loading,
    recommendations,
    training,
)
from basketlab.jobs.history import IncrementalHistoryTable
from basketlab.modeling.classifier import FULL, HOLDOUT, Recipe
from basketlab.plans.staging import scratch_scope
from basketlab.recommend.recommender import Recommender
from basketlab.recommend.stored import StoredRecommendations
from basketlab.session import build_session
from basketlab.sources.feature_store import FORMATS, FeatureStore, has_export
from basketlab.sources.tables import GroceryTables
from basketlab.streaming.lookups import serve_requests
from basketlab.streaming.runtime import StreamSink, read_file_stream

Job = Callable[[SparkSession, argparse.Namespace], DataFrame | None]

_OPTIONS = {
    "exports": {"required": True, "help": "folder of the six CSV exports"},
    "tables": {"required": True, "help": "folder of the typed input tables"},
    "features": {"required": True, "help": "folder of the feature tables"},
    "format": {
        "choices": FORMATS,
        "default": "parquet",
        "help": "format to write features in",
    },
    "model": {"required": True, "help": "path of the saved model"},
    "output": {"required": True, "help": "where to store the results"},
    "sample": {
        "action": "store_true",
        "help": "look at a twentieth of the order lines",
    },
    "trees": {"type": int, "help": "number of trees, if not the recipe's"},
    "partitions": {
        "type": int,
        "help": "fewest partitions to train on; large tables get more",
    },
    "lists": {"required": True, "help": "path of the stored recommendations"},
    "stop-after": {"type": int, "help": "number of the last stage to run"},
    "users": {
        "required": True,
        "type": int,
        "nargs": "+",
        "help": "user ids to look up",
    },
    "lines": {"required": True, "help": "Parquet path of the new order lines"},
    "batch": {
        "required": True,
        "help": "name of the batch; each name is merged only once",
    },
    "inbox": {
        "required": True,
        "help": "folder in which Parquet files of requests arrive",
    },
    "interval": {"help": "keep running, with a batch this often, such as '1 minute'"},
}
_STORE_OPTIONS = ("tables", "features")
_TRAINING_OPTIONS = ("trees", "partitions")


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments, run the selected job and print its summary."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("basketlab").setLevel(logging.INFO)
    spark = build_session(f"basketlab {args.command}")
    with scratch_scope(spark):
        summary = args.job(spark, args)
        if summary is not None:
            summary.show(50, truncate=False)


def _load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load the CSV exports into typed tables."""
    return loading.load_exports(spark, args.exports, args.tables)


def _merge_orders(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Parse incoming order files and merge them into the orders table."""
    tables = GroceryTables(spark, args.tables)
    ingested = deliveries.ingest_order_files(tables.order_files, args.output)
    deliveries.OrderBook(spark, tables.changes["grocery_orders"]).merge(
        ingested["accepted"]
    )
    return ingested["accounts"].drop("file_id").groupBy().sum()


def _explore(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run data quality checks and write all reports."""
    sampling_config = exploration.SamplingConfig() if args.sample else None
    return exploration.run_exploration(spark, args.tables, args.output, sampling_config)


def _features(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write all feature tables."""
    control_totals = features.export_features(
        spark, args.tables, args.features, args.format
    )
    store = FeatureStore(spark, args.features, args.format)
    features.export_product_reorder_rate(GroceryTables(spark, args.tables), store)
    return control_totals


def _refresh_history(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Append a batch to the prior order lines and merge it into the feature store's history."""
    tables, store = _open_inputs(spark, args)
    lines = spark.read.parquet(args.lines)
    history_path = store.path("user_product_history")
    if not has_export(spark, history_path):
        raise FileNotFoundError(
            f"there is no history at {history_path}; run 'features' first"
        )
    history = IncrementalHistoryTable(spark, history_path)
    # Append the lines last, so a rerun after a history rebuild never double-counts them.
    if not tables.has_lines(args.batch):
        history.merge(lines, tables.orders, args.batch)
        tables.add_lines(lines, args.batch)
    return history.read().groupBy("change").count()


def _train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fit the reorder model on all labelled user-product pairs and save it."""
    training_set = training.assemble_training_set(*_open_inputs(spark, args))
    training.train_model(training_set, args.model, _sized(FULL, args))


def _evaluate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Train and evaluate a model on an 80/20 split of the labelled pairs."""
    tables, store = _open_inputs(spark, args)
    history = training.labelled_history(tables, store)
    users = store.read("user_features")
    outputs = training.train_and_evaluate(
        history, users, args.output, _sized(HOLDOUT, args)
    )
    return outputs["class_report"].orderBy("report_row")


def _compare(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Evaluate both training recipes on the same held-out customers and save the better model."""
    training_set = training.assemble_training_set(*_open_inputs(spark, args))
    recipes = [_sized(recipe, args) for recipe in (FULL, HOLDOUT)]
    return training.compare_training_configs(training_set, args.output, recipes)


def _predict(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write reorder probabilities for users whose last order is in the test set."""
    tables, store = _open_inputs(spark, args)
    predictions = training.predict_withheld_orders(
        tables.orders, store, args.model, args.output
    )
    return predictions.groupBy("prediction").count()


def _recommend(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the top five and bottom five products for each user."""
    tables, store = _open_inputs(spark, args)
    recommendations.store_recommendations(
        tables.products, store, args.model, args.output
    )


def _lookup(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the top and bottom products for the given users, one JSON line per user."""
    _print_recommendations(spark, _load_recommender(spark, args), args.users)


def _lookup_stored(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print precomputed recommendations without loading the model or features."""
    _print_recommendations(spark, StoredRecommendations(spark, args.lists), args.users)


def _serve(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Serve lookup requests streamed from a folder."""
    requests = read_file_stream(spark, args.inbox, "recommendation_requests")
    sink = StreamSink(args.output, args.interval)
    responses = serve_requests(requests, _load_recommender(spark, args), sink).result()
    return responses.groupBy("known_user").count()


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the recommendation pipeline end to end, resuming a previous run if there is one."""
    return recommendations.run_end_to_end(
        spark, args.tables, args.output, args.stop_after, _sized(FULL, args)
    ).orderBy("stage_no")


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Refresh a run's recommendations from new orders and order lines, without retraining."""
    file_lines = GroceryTables(spark, args.tables).order_files
    recommendations.refresh_recommendations(
        spark,
        args.tables,
        args.output,
        file_lines,
        spark.read.parquet(args.lines),
        args.batch,
    )


_COMMANDS: dict[str, tuple[Job, Sequence[str]]] = {
    "load": (_load, ["exports", "tables"]),
    "merge-orders": (_merge_orders, ["tables", "output"]),
    "explore": (_explore, ["tables", "output", "sample"]),
    "features": (_features, [*_STORE_OPTIONS, "format"]),
    "refresh-history": (_refresh_history, [*_STORE_OPTIONS, "lines", "batch"]),
    "train": (_train, [*_STORE_OPTIONS, "model", *_TRAINING_OPTIONS]),
    "evaluate": (_evaluate, [*_STORE_OPTIONS, "output", *_TRAINING_OPTIONS]),
    "compare": (_compare, [*_STORE_OPTIONS, "output", *_TRAINING_OPTIONS]),
    "predict": (_predict, [*_STORE_OPTIONS, "model", "output"]),
    "recommend": (_recommend, [*_STORE_OPTIONS, "model", "output"]),
    "lookup": (_lookup, [*_STORE_OPTIONS, "model", "users"]),
    "lookup-stored": (_lookup_stored, ["lists", "users"]),
    "serve": (_serve, [*_STORE_OPTIONS, "model", "inbox", "output", "interval"]),
    "run": (_run, ["tables", "output", "stop-after", *_TRAINING_OPTIONS]),
    "refresh": (_refresh, ["tables", "output", "lines", "batch"]),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="basketlab", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (job, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for option in options:
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
    return parser


def _open_inputs(
    spark: SparkSession, args: argparse.Namespace
) -> tuple[GroceryTables, FeatureStore]:
    return GroceryTables(spark, args.tables), FeatureStore(spark, args.features)


def _load_recommender(spark: SparkSession, args: argparse.Namespace) -> Recommender:
    tables, store = _open_inputs(spark, args)
    return Recommender.load(args.model, store, tables.products)


def _print_recommendations(
    spark: SparkSession,
    source: Recommender | StoredRecommendations,
    user_ids: Sequence[int],
) -> None:
    users = spark.range(1).select(
        F.explode(F.lit(user_ids).cast("array<long>")).alias("user_id")
    )
    for row in sorted(source.answer(users).collect(), key=lambda row: row.user_id):
        record = {
            "user_id": row.user_id,
            "top": row.top_names,
            "bottom": row.bottom_names,
        }
        print(json.dumps(record, ensure_ascii=False))


def _sized(recipe: Recipe, args: argparse.Namespace) -> Recipe:
    return replace(
        recipe,
        **{name: vars(args)[name] for name in _TRAINING_OPTIONS if vars(args)[name]},
    )
