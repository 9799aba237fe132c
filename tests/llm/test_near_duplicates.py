"""Test the Chosen Path similarity join against a brute-force all-pairs comparison."""

from itertools import combinations

import numpy as np
import pytest

from basketlab.llm import corpus, queries
from basketlab.llm.chosen_path import LEVELS_PER_PASS, ChosenPathForest
from basketlab.llm.corpus import read_table
from basketlab.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from basketlab.llm.words import RaggedArray, sizes_to_offsets
from tests.compare import to_sorted_rows
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    perturb_text,
    generate_text,
    tokenize,
)


def brute_force_deduplicate(
    rows: list[tuple[int, str | None]], width: int
) -> list[tuple]:
    shingle_sets = {}
    for doc_id, text in rows:
        words = [word.encode().lower() for word in tokenize(text)]
        starts = range(max(len(words) - width + 1, 1) if words else 0)
        shingle_sets[doc_id] = {
            hash(tuple(words[start : start + width])) for start in starts
        }
    component = {doc_id: doc_id for doc_id in shingle_sets}
    for (a, shingles_a), (b, shingles_b) in combinations(shingle_sets.items(), 2):
        overlap = len(shingles_a & shingles_b)
        if overlap and 100 * overlap >= 80 * (
            len(shingles_a) + len(shingles_b) - overlap
        ):
            low, high = sorted((component[a], component[b]))
            component = {
                doc_id: low if c == high else c for doc_id, c in component.items()
            }
    return sorted(
        (n, len(shingle_sets[n]), component[n], component[n] == n) for n in shingle_sets
    )


def numbered(start: int, end: int) -> str:
    return " ".join(f"w{number}" for number in range(start, end))


@pytest.mark.parametrize("width", [2, 5])
def test_duplicates_transitive_matches_and_edge_cases_match_brute_force(spark, width):
    base_text = generate_text(1, 200)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        perturb_text(LONG_TEXT, 1, 1_000),
        LONG_TEXT[: len(LONG_TEXT) // 2],
        *["ONE", "one two", "One\tTWO", "É é", "é é"],
        *[perturb_text(base_text, seed, seed) for seed in range(25)],
        *[numbered(1_000 + 8 * step, 1_100 + 8 * step) for step in range(12)],
        # Overlaps of 80 and 79 out of 100 shingles: at and just below the threshold.
        *[numbered(0, 99 + width), numbered(0, 79 + width), numbered(21, 99 + width)],
        *[f"{base_text[:400]} {generate_text(seed, 25)}" for seed in range(100, 130)],
    ]
    rows = [((-1) ** i * i * 2**40, text) for i, text in enumerate(texts)]
    assert to_sorted_rows(
        find_near_duplicate_groups(documents(spark, rows), width)
    ) == brute_force_deduplicate(rows, width)


def test_splitting_and_tiling_large_nodes_preserves_matches(
    spark, many_slices, monkeypatch
):
    monkeypatch.setattr(corpus, "MAX_BROADCAST_ROWS", 0)
    base_text = generate_text(2, 150)
    rows = [(seed, perturb_text(base_text, seed, 1 + seed % 14)) for seed in range(200)]
    groups_df = find_near_duplicate_groups(
        documents(spark, rows), 2, ChosenPathForest(leaf_size=16, passes=2)
    )
    assert to_sorted_rows(groups_df) == brute_force_deduplicate(rows, 2)


def test_sample_corpus_matches_brute_force(spark, medium_folder):
    rows = (
        read_table(spark, medium_folder, "documents").select("doc_id", "text").collect()
    )
    assert to_sorted_rows(
        queries.near_duplicates(spark, medium_folder)
    ) == brute_force_deduplicate(rows, 2)


def test_miss_rate_at_threshold_matches_prediction():
    forest = ChosenPathForest()
    num_pairs = 2_000
    num_trees = 3
    elements = np.random.default_rng(0).integers(
        0, 2**64, (num_pairs, 100), dtype=np.uint64
    )
    flattened_sets = np.concatenate([elements[:, :90], elements[:, 10:]]).ravel()
    signatures = forest.signatures(
        RaggedArray(flattened_sets, sizes_to_offsets([90] * 2 * num_pairs))
    )
    estimated_jaccard = (signatures[:num_pairs] == signatures[num_pairs:]).mean(axis=1)
    assert estimated_jaccard.mean() == pytest.approx(0.8, abs=0.005)
    assert estimated_jaccard.std() == pytest.approx(
        np.sqrt(0.8 * 0.2 / signatures.shape[1]), rel=0.1
    )

    roots = np.tile(np.arange(1, num_trees + 1, dtype=np.uint64), 2 * num_pairs)
    set_indices, nodes = forest.descend(
        signatures, RaggedArray(roots, sizes_to_offsets([num_trees] * 2 * num_pairs))
    )
    is_left = set_indices < num_pairs
    nodes_by_side = [
        set(zip(set_indices[mask] % num_pairs, nodes[mask]))
        for mask in (is_left, ~is_left)
    ]
    observed_miss_rate = (
        1 - len({pair for pair, _ in nodes_by_side[0] & nodes_by_side[1]}) / num_pairs
    )
    assert observed_miss_rate == pytest.approx(
        forest.miss_rate(num_trees, LEVELS_PER_PASS), abs=0.05
    )
    assert forest.miss_rate(forest.trees, LEVELS_PER_PASS) < 2e-5


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(3, 300)
    rows = [
        (5, text),
        (5, text),
        (6, perturb_text(text, 1, 2)),
        (None, text),
        (7, None),
        (8, None),
    ]
    rows += [(9, "a second text"), (9, "another one"), (10, "another one")]
    docs_df = documents(spark, rows).selectExpr(
        "*", "false AS kept", "1 AS row", "2 AS count"
    )
    assert to_sorted_rows(drop_near_duplicates(docs_df)) == [
        (doc_id, expected_text, False, 1, 2)
        for doc_id, expected_text in [
            (None, text),
            (5, text),
            (7, None),
            (8, None),
            (9, "a second text"),
        ]
    ]


def test_empty_table_produces_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).count() == 0
