"""Test that the shared plan helpers match their naive equivalents and handle skewed keys."""

import itertools
import random
import statistics
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from basketlab.plans.concurrent import map_concurrently
from basketlab.plans.medians import aggregate_with_median
from basketlab.plans.ordered import with_running_totals
from basketlab.plans.staging import materialize, scratch_scope, get_shared_folder
from tests.compare import assert_same_rows, to_sorted_rows


def get_input_files(df):
    return [Path(urlparse(uri).path) for uri in df.inputFiles()]


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_totals_accumulate_across_partitions(spark, many_slices, keys):
    rng = random.Random(1)
    rows = [
        (rng.choice([0, 1, 1, 1, 1, 2]), n, rng.choice([None, -2, 5]))
        for n in range(300)
    ]
    totals, expected = {}, []
    for key, n, amount in rows:
        group = key if keys else None
        totals[group] = totals.get(group, 0) + (amount or 0)
        expected.append((key, n, totals[group]))
    df = spark.createDataFrame(rows, "key int, n int, amount int")
    assert to_sorted_rows(with_running_totals(df, keys, ["n"], ["amount"])) == sorted(
        expected
    )


@pytest.mark.parametrize("max_counters", [0, 1000])
@pytest.mark.parametrize("weight", [None, "times"])
def test_medians_are_exact_on_both_code_paths(spark, many_slices, max_counters, weight):
    rng = random.Random(2)
    rows = [(0, rng.random(), rng.randint(1, 3)) for _ in range(200)] + [
        (0, None, 9),
        (1, None, 1),
    ]
    rows += [
        (key, float(rng.randint(0, 3)), 1)
        for key in range(2, 20)
        for _ in range(key // 2)
    ]
    expected = []
    for key, group in itertools.groupby(rows, key=lambda row: row[0]):
        values = [
            v for _, v, n in group if v is not None for _ in range(n if weight else 1)
        ]
        expected.append((key, statistics.median(values) if values else None))
    df = spark.createDataFrame(rows, "key int, value double, times int")
    medians = aggregate_with_median(
        df,
        "key",
        "value",
        "median",
        F.count("*"),
        weight=weight,
        max_counters=max_counters,
    )
    assert_same_rows(to_sorted_rows(medians.select("key", "median")), expected)


def test_materialized_files_use_shared_folder_and_are_deleted_on_scope_exit(spark):
    unscoped_files = get_input_files(materialize(spark.range(3)))
    with scratch_scope(spark):
        (df,) = map_concurrently(spark, materialize, [spark.range(3)])
        scoped_files = get_input_files(df)
        assert all(path.exists() for path in scoped_files)
    shared_folder = urlparse(get_shared_folder(spark)).path
    assert all(
        path.is_relative_to(shared_folder) for path in unscoped_files + scoped_files
    )
    assert all(path.exists() for path in unscoped_files)
    assert not any(path.exists() for path in scoped_files)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert get_shared_folder(session) == "hdfs:///shared"


def test_map_concurrently_propagates_exceptions(spark):
    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, lambda n: 1 / n, [1, 0])
