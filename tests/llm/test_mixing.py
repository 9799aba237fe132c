"""Test source mixing against iterative reference computations of targets and shard quotas."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from basketlab.llm import queries
from basketlab.llm.corpus import read_table
from basketlab.llm.mixing import MixConfig, SourceMix, round_robin_weights
from tests.compare import to_sorted_rows
from tests.llm.corpora import (
    LONG_TEXT,
    index_by_id,
    get_executed_plan,
    generate_text,
    tokenize,
)

SCHEMA = "doc_id long, source string, text string"
PLAN = MixConfig(volume=1.5, max_epochs=2, block_words=16, blocks_per_shard=50)
SOURCES = ["B", "a", "a", "a", "a", "a", "é", "", None, None]
ROWS = [(n, SOURCES[n % 10], generate_text(n, 5 + n % 47)) for n in range(200)] + [
    (200, "a", None),
    (201, "hollow", " \n"),
    (None, "B", "two\n\nparagraphs  here"),
    (202, "😀", generate_text(0, 900)),
]


def compute_expected_targets(rows: list[tuple]) -> dict:
    word_counts = Counter()
    for _, source, text in rows:
        word_counts[source] += len(tokenize(text))
    sorted_sources = sorted(word_counts, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[n % 3] for n, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        words_per_weight = (1.5 * word_counts.total() - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source in weights
            if weights[source] * words_per_weight > 2 * word_counts[source]
        ]
        if not capped_sources:
            return {
                s: targets[s] if s in targets else weights[s] * words_per_weight
                for s in sorted_sources
            }
        for source in capped_sources:
            targets[source] = 2 * word_counts[source]
            del weights[source]


def assert_near_targets(usage: dict, rows: list[tuple], block_words: int) -> None:
    targets = compute_expected_targets(rows)
    sampled_words = Counter()
    assert len(usage) == len(rows)
    for doc_id, source, text in rows:
        row = usage[doc_id]
        assert row.size == len(tokenize(text)) and 0 <= row.taken <= 2 * row.size
        assert row.target == pytest.approx(targets[source])
        sampled_words[source] += row.taken
    assert all(
        abs(sampled_words[source] - targets[source]) <= 1.5 * block_words
        for source in targets
    )


@pytest.fixture(scope="module")
def mix(spark):
    docs_df = spark.createDataFrame(ROWS + ROWS[:3], SCHEMA)
    docs_df = docs_df.selectExpr("*", "1 AS size", "2 AS block")
    return SourceMix(docs_df, round_robin_weights([3, 1, 2]), PLAN)


def test_source_usage_is_within_tolerance_of_capped_targets(mix):
    assert_near_targets(index_by_id(mix.usage()), ROWS, PLAN.block_words)
    assert mix.usage().count() == len(ROWS)
    assert "Python" not in get_executed_plan(mix.usage()) + get_executed_plan(
        mix.excerpts()
    )


def test_text_column_is_shuffled_once(mix):
    plan = mix.excerpts()._jdf.queryExecution().executedPlan().executedPlan()

    def count_text_shuffles(node):
        is_text_shuffle = node.nodeName() == "Exchange" and "text" in node.toString()
        children = [node.children().apply(n) for n in range(node.children().size())]
        return is_text_shuffle + sum(map(count_text_shuffles, children))

    assert count_text_shuffles(plan) == 1


def test_shard_quotas_match_sainte_lague_apportionment(mix):
    targets = compute_expected_targets(ROWS)
    allocated_blocks = Counter()
    expected_quotas = Counter()
    for slot in range(round(sum(targets.values()) / PLAN.block_words)):
        next_source = max(
            targets,
            key=lambda source: targets[source] / (2 * allocated_blocks[source] + 1),
        )
        allocated_blocks[next_source] += 1
        expected_quotas[slot // PLAN.blocks_per_shard, next_source] += 1
    assert {
        (row.shard, row.source): row.blocks for row in mix.shard_quotas().collect()
    } == expected_quotas


def test_excerpts_pack_sampled_words_into_fixed_size_blocks(mix):
    texts = {row[0]: row[2] for row in ROWS}
    offsets_by_slot = defaultdict(list)
    sampled_words = Counter()
    for row in mix.excerpts().collect():
        words = tokenize(texts[row.doc_id])[row.first_word :][: row.taken]
        assert tokenize(row.text) == words and row.text in texts[row.doc_id]
        offsets_by_slot[row.slot, row.source] += range(
            row.offset, row.offset + row.taken
        )
        sampled_words[row.doc_id] += row.taken
    assert sampled_words == Counter(
        {n: row.taken for n, row in index_by_id(mix.usage()).items()}
    )
    assert sorted(slot for slot, _ in offsets_by_slot) == list(
        range(len(offsets_by_slot))
    )
    assert all(
        sorted(offsets) == list(range(len(offsets)))
        for offsets in offsets_by_slot.values()
    )
    partial_block_sources = [
        source
        for (_, source), offsets in offsets_by_slot.items()
        if len(offsets) != PLAN.block_words
    ]
    assert len(partial_block_sources) == len(set(partial_block_sources))


def test_mix_is_independent_of_row_order_and_partitioning(spark, mix, many_slices):
    docs_df = spark.createDataFrame(ROWS[::-1], SCHEMA).repartition(3)
    repartitioned_mix = SourceMix(docs_df, round_robin_weights([3, 1, 2]), PLAN)
    assert to_sorted_rows(repartitioned_mix.excerpts()) == to_sorted_rows(
        mix.excerpts()
    )


def test_long_text_spans_blocks_and_unweighted_source_is_excluded(spark):
    docs_df = spark.createDataFrame(
        [(1, "long", LONG_TEXT), (2, "other", generate_text(1, 50))], SCHEMA
    )
    single_source_mix = SourceMix(
        docs_df, lambda source: F.when(source == "long", 1), MixConfig(volume=0.5)
    )
    excerpts = single_source_mix.excerpts().collect()
    assert {row.doc_id for row in excerpts} == {1}
    assert sum(len(tokenize(row.text)) for row in excerpts) == pytest.approx(
        75_025, abs=128
    )
    assert max(row.first_word for row in excerpts) > 140_000


def test_empty_table_produces_empty_mix(spark):
    empty_mix = SourceMix(spark.createDataFrame([], SCHEMA), round_robin_weights([1]))
    assert (
        empty_mix.usage().count()
        == empty_mix.excerpts().count()
        == empty_mix.shard_quotas().count()
        == 0
    )


def test_sample_mix_is_within_tolerance_of_targets(spark, medium_folder):
    docs_df = read_table(spark, medium_folder, "documents").select(
        "doc_id", "source", "text"
    )
    usage = index_by_id(queries.source_mix(spark, medium_folder))
    assert_near_targets(usage, docs_df.collect(), MixConfig.block_words)
