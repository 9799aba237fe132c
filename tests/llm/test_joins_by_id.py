"""Test that each strategy for joining on ``doc_id`` returns the same rows as a plain join."""

import pytest
from pyspark.sql import functions as F

from basketlab.llm import corpus
from basketlab.llm.sieve import MAX_SIEVE_IDS, build_id_prefilter
from tests.compare import to_sorted_rows
from tests.llm.corpora import documents


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
@pytest.mark.parametrize("sieve_ids", [0, MAX_SIEVE_IDS])
def test_join_above_broadcast_threshold_matches_plain_join(
    spark, monkeypatch, how, sieve_ids
):
    monkeypatch.setattr(corpus, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(corpus, "MAX_SIEVE_IDS", sieve_ids)
    docs_df = documents(
        spark, [(n, f"text {n}") for n in [*range(-50, 900), 7, None, 2**40]]
    )
    docs_df = docs_df.select("text", "doc_id")
    lookup_rows = [(n, 1) for n in range(-49, 1_000, 7)] + [(7, 2), (None, 3)]
    lookup_df = spark.createDataFrame(lookup_rows, "doc_id int, fact int")
    actual_df = corpus.join_on_doc_id(docs_df, lookup_df, how)
    expected_df = docs_df.join(lookup_df, "doc_id", how)
    assert actual_df.dtypes == expected_df.dtypes and to_sorted_rows(
        actual_df
    ) == to_sorted_rows(expected_df)


def test_id_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    ids_df = spark.range(200_000).toDF("doc_id")
    is_member = F.col("doc_id") % 10 == 0
    counts_df = (
        ids_df.filter(build_id_prefilter(ids_df.filter(is_member), 20_000))
        .groupBy(is_member)
        .count()
    )
    counts = dict(counts_df.collect())
    assert counts[True] == 20_000 and counts[False] < 0.01 * 180_000
