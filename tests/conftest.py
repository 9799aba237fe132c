"""Shared fixtures for the Spark session and the test datasets."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from dataclasses import replace

import pytest
from pyspark.sql import SparkSession

from basketlab.jobs.training import prepare_scoring_artifacts
from basketlab.session import build_session, session_settings
from basketlab.sources.tables import GroceryTables
from tests import shops


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = build_session(
        "basketlab-tests",
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "3g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.shuffle.partitions": "4",
            "spark.basketlab.buckets": "4",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override Spark session settings for the duration of one test."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(session_settings(spark, settings))


@pytest.fixture
def many_slices(configure: Callable[[dict[str, str]], None]) -> None:
    """Disable AQE coalescing so small shuffles span multiple partitions, as large ones do."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture(scope="session")
def small_folder() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium_folder() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def tiny_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    return shops.write_shop(tmp_path_factory.mktemp("tiny"), shops.TINY_SHOP)


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    return shops.write_shop(tmp_path_factory.mktemp("odd"), shops.make_edge_case_shop())


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    return shops.write_shop(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def tiny(spark: SparkSession, tiny_folder: str) -> GroceryTables:
    return GroceryTables(spark, tiny_folder)


@pytest.fixture(scope="session")
def odd(spark: SparkSession, odd_folder: str) -> GroceryTables:
    return GroceryTables(spark, odd_folder)


@pytest.fixture(scope="session")
def medium(spark: SparkSession, medium_folder: str) -> GroceryTables:
    return GroceryTables(spark, medium_folder)
