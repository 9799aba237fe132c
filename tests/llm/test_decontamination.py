"""Test block-max WAND against exhaustive scoring, and leak detection on injected leaks."""

import math
import unicodedata
from collections import Counter

import numpy as np
import pytest

from basketlab.llm import queries
from basketlab.llm.corpus import read_table
from basketlab.llm.decontamination import LeakSearchConfig, find_leaks
from basketlab.llm.wand import BlockMaxIndex
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    perturb_text,
    get_executed_plan,
    generate_text,
)

BENCHMARK_ITEM_SCHEMA = "item_id long, question string, answer string"


@pytest.mark.parametrize("threshold", [1, 150, 400, 900, 10**6])
def test_wand_matches_exhaustive_scoring(threshold):
    rng = np.random.default_rng(threshold)
    frequency = 0.7 / np.arange(1, 61) ** 0.8
    impacts = (rng.pareto(1.5, (700, 60)) * 10 + 1).astype(np.int64)
    impacts *= rng.random((700, 60)) < frequency
    query_term_mask = rng.random((50, 70)) < 0.25
    entries, terms = np.nonzero(impacts)
    index = BlockMaxIndex(terms.astype(np.uint64), entries, impacts[entries, terms])

    query_ids, query_terms = np.nonzero(query_term_mask)
    positions, term_ids = index.look_up(query_terms.astype(np.uint64))
    hits = index.search(
        np.tile(query_ids[positions], 2), np.tile(term_ids, 2), threshold
    )
    scores = query_term_mask[:, :60] @ impacts.T
    expected = [[q, e, scores[q, e]] for q, e in zip(*np.nonzero(scores >= threshold))]
    assert sorted(hits.tolist()) == expected


@pytest.mark.parametrize("words_per_index", [10**6, 600])
def test_detects_injected_leaks_without_false_positives(spark, words_per_index):
    items = [(n, generate_text(n, 30), generate_text(100 + n, 8)) for n in range(20)]
    items += [
        (20, generate_text(20, 400), None),
        (21, generate_text(21, 14), "42"),
        (None, generate_text(22, 20), ""),
    ]
    items += [items[0], (30, None, None), (31, "ba de", None)]
    item_texts = {n: f"{question}\n{answer or ''}" for n, question, answer in items}
    leak_cases = {
        100: (
            f"{generate_text(500, 50)} {item_texts[0]} {generate_text(501, 90)}",
            [0],
        ),
        101: (f"{LONG_TEXT} {item_texts[1]}", [1]),
        102: (item_texts[2].replace(" ", ",\n").replace("a", "A"), [2]),
        103: (perturb_text(item_texts[3], 0, 2), [3]),
        104: (f"{generate_text(502, 60)} {items[4][1]}", [4]),
        105: (" ".join(item_texts[20].split()[150:200]), [20]),
        106: (
            f"{item_texts[6]} {item_texts[5]} {item_texts[None]} {item_texts[6]}",
            [5, 6, None],
        ),
        107: (f"{items[21][1]} and the answer is 42", [21]),
        108: (" ".join(sorted(item_texts[7].split())), []),
        109: (" ".join(item_texts[8].split()[:10]), []),
    }
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(n, text) for n, (text, _) in leak_cases.items()],
    ]
    rows += [(None, item_texts[9]), (None, item_texts[9])]
    docs_df = documents(spark, rows).selectExpr("*", "1 AS leaks", "2 AS more_leaks")
    config = LeakSearchConfig(words_per_index=words_per_index)
    result_df = find_leaks(
        docs_df, spark.createDataFrame(items, BENCHMARK_ITEM_SCHEMA), config
    )

    rows_by_id = index_by_id(result_df)
    expected = (
        {n: [] for n in range(8)}
        | {n: ids for n, (_, ids) in leak_cases.items()}
        | {None: [9]}
    )
    assert {
        n: [leak.item_id for leak in row.leaks] for n, row in rows_by_id.items()
    } == expected
    assert rows_by_id[100].leaks[0][2:] == (38, 1.0, 1.0) and rows_by_id[104].leaks[0][
        2:
    ] == (30, 1.0, 0.0)
    assert rows_by_id[107].leaks[0].answer_overlap == 1.0
    assert result_df.count() == len(rows) and rows_by_id[100].more_leaks == 2
    assert "Exchange" not in get_executed_plan(result_df)


def test_scores_match_bm25_formula(spark):
    texts = ["a b c d e a f", "a g h i j", "k l m b n o p q r"]
    items_df = spark.createDataFrame(
        [(n, text, None) for n, text in enumerate(texts)], BENCHMARK_ITEM_SCHEMA
    )
    config = LeakSearchConfig(term_words=1, words_per_index=8)
    (leak,) = (
        find_leaks(documents(spark, [(1, "x a b c d e y")]), items_df, config)
        .first()
        .leaks
    )

    def compute_term_score(word, term_freq):
        doc_freq = sum(word in text for text in texts)
        idf = math.log(1 + (3 - doc_freq + 0.5) / (doc_freq + 0.5))
        return idf * term_freq * 2.2 / (term_freq + 1.2 * (0.25 + 0.75 * 7 / (21 / 3)))

    expected = sum(compute_term_score(*entry) for entry in Counter("abcdea").items())
    assert leak.bm25 == pytest.approx(expected, rel=1e-5)


def test_handles_empty_tables(spark):
    docs_df = documents(spark, [(1, "a b c d e")])
    items = [(1, "a b c d e", None)]
    assert (
        find_leaks(docs_df, spark.createDataFrame([], BENCHMARK_ITEM_SCHEMA))
        .first()
        .leaks
        == []
    )
    assert (
        find_leaks(
            docs_df.limit(0), spark.createDataFrame(items, BENCHMARK_ITEM_SCHEMA)
        ).count()
        == 0
    )


def test_sample_leaks_match_substring_search(spark, medium_folder):
    def read_normalized_texts(table_name):
        rows = read_table(spark, medium_folder, table_name).collect()
        return {row[0]: " ".join(row.text.lower().split()) for row in rows}

    items = read_normalized_texts("benchmark").values()
    texts = read_normalized_texts("documents")
    leaked_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    rows_by_id = index_by_id(queries.benchmark_leaks(spark, medium_folder))
    assert rows_by_id.keys() == texts.keys()
    assert (
        leaked_ids
        and {doc_id for doc_id, row in rows_by_id.items() if row.contaminated}
        == leaked_ids
    )


def test_detects_leaks_across_case_and_unicode_variants(spark):
    question = 'Wofür steht "größte Fläche" im fiktiven Café'
    answer = "für die süße Öde"
    original = f"{question} {answer}"
    variants = [
        original,
        original.upper(),
        unicodedata.normalize("NFD", original),
        original.replace('"größte Fläche"', "\u201egrößte Fläche\u201c").replace(
            "fi", "\ufb01"
        ),
        original.replace(" ", "\xa0"),
        original.replace("e", "\xade").replace("r", "\u200br"),
    ]
    docs_df = documents(
        spark, enumerate([*variants, original.replace("ü", "a").replace("ä", "o")])
    )
    invalid_utf8_df = docs_df.filter("doc_id = 0").selectExpr(
        "9", "concat(text, string(X'FF'))"
    )
    benchmark_df = spark.createDataFrame([(1, question, answer)], BENCHMARK_ITEM_SCHEMA)
    result_df = find_leaks(docs_df.union(invalid_utf8_df), benchmark_df).select(
        "doc_id", "leaks.shared_words"
    )
    assert dict(result_df.collect()) == dict.fromkeys([*range(6), 9], [11]) | {6: []}
