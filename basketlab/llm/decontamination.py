"""Detect benchmark contamination in training text using BM25 retrieval and n-gram overlap."""

from __future__ import annotations

import math
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlab.llm.corpus import broadcast, unique_column_name, with_text_columns
from basketlab.llm.wand import BlockMaxIndex
from basketlab.llm.words import (
    WORD_TOKEN_CLASSES,
    RaggedArray,
    TextBuffer,
    sizes_to_offsets,
    window_coverage_mask,
    expand_runs,
)
from basketlab.plans.joins import join_summary
from basketlab.plans.staging import materialize

LEAKS_SCHEMA = (
    "array<struct<item_id: long, bm25: double, shared_words: long,"
    " question_overlap: double, answer_overlap: double>>"
)
_IMPACT_SCALE = 2**24
# These match soft hyphens and zero-width characters, and non-ASCII punctuation, symbols and spaces.
_INVISIBLE_CHAR_PATTERN = r"\p{Cf}"
_NON_ASCII_SEPARATOR_PATTERN = r"[^\x00-\x7F\pL\pM\pN]"


@dataclass(frozen=True)
class LeakSearchConfig:
    """Leak search settings. Word matching ignores punctuation, case and Unicode normalization form.

    Retrieval: terms are n-grams of ``term_words`` words. Items are indexed in segments of at most
    ``segment_terms`` terms. Passages are twice that long and overlap by half, so a copied segment
    always fits in one passage. A passage retrieves a segment if its BM25 score is at least
    ``min_score_share`` of the segment's score against itself.

    Verification: an item's word counts as shared if it is part of an n-gram of ``run_words`` words
    that also occurs in or next to the matching passages; a shorter answer must match in full. An
    item is reported as leaked if the fraction of shared words reaches ``min_overlap`` or their
    count reaches ``enough_words``.

    ``words_per_index`` limits the size of each index that is built and broadcast. A larger
    benchmark is searched one shard at a time, which does not affect the scores.
    """

    term_words: int = 2
    segment_terms: int = 64
    k1: float = 1.2
    b: float = 0.75
    min_score_share: float = 0.2
    run_words: int = 5
    min_overlap: float = 0.6
    enough_words: int = 16
    words_per_index: int = 1_000_000


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
) -> DataFrame:
    """Add or replace ``leaks``, the benchmark items found anywhere in each document's ``text``.

    ``benchmark`` has the columns ``item_id``, ``question`` and ``answer``. An item without an answer
    is treated as a completion task, with the last quarter of its words as the answer. Each leak has
    the ``item_id``, its best ``bm25`` score, its ``shared_words`` count, and the overlap ratios
    ``question_overlap`` and ``answer_overlap``. Leaks are sorted by ``shared_words`` descending,
    then by item id.

    Null items and items with fewer than ``run_words`` words are too short to indicate contamination
    and never match. Duplicate items count once, and a null item id is reported as null. A null or
    empty text, or an empty benchmark, yields no leaks. Documents are not shuffled: duplicate rows
    are preserved and empty input gives empty output.
    """
    result_df = documents.withColumn("leaks", F.array().cast(LEAKS_SCHEMA))
    for shard_id, index in enumerate(_build_index_shards(benchmark, config)):
        # Materialize between shards so that executors hold only one index at a time.
        result_df = _search_index_shard(
            materialize(result_df) if shard_id else result_df, index
        )
    ranked_leaks = F.transform(
        "leaks",
        lambda leak: F.struct(
            (-leak["shared_words"]).alias("rank"), leak.alias("leak")
        ),
    )
    return result_df.withColumn("leaks", F.array_sort(ranked_leaks)["leak"])


def _search_index_shard(documents: DataFrame, index: _BenchmarkIndex) -> DataFrame:
    index_bc = broadcast(documents.sparkSession, index)
    new_leaks_col = unique_column_name(documents, "more_leaks")
    searched_df = with_text_columns(
        documents,
        "text",
        f"{new_leaks_col} {LEAKS_SCHEMA}",
        lambda texts: [index_bc.value.leaks(texts)],
    )
    return searched_df.withColumn("leaks", F.concat("leaks", new_leaks_col)).drop(
        new_leaks_col
    )


def _words(texts: pa.Array) -> RaggedArray:
    """Tokenize each text into words, normalizing Unicode form, case and punctuation."""
    encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    normalized = (
        unicodedata.normalize("NFKC", text.decode(errors="replace")) for text in encoded
    )
    casefolded = pa.array([text.casefold() for text in normalized], pa.large_string())
    visible = pc.replace_substring_regex(casefolded, _INVISIBLE_CHAR_PATTERN, "")
    return TextBuffer.of(
        pc.replace_substring_regex(visible, _NON_ASCII_SEPARATOR_PATTERN, " ")
    ).tokens(WORD_TOKEN_CLASSES)


def _build_index_shards(
    benchmark: DataFrame, config: LeakSearchConfig
) -> Iterator[_BenchmarkIndex]:
    """Yield index shards of bounded size, using term statistics from the whole benchmark."""
    items_df = materialize(_analyze_benchmark_items(benchmark, config))
    totals_df = items_df.agg(
        F.sum("segments"), F.sum(F.size("terms")), F.sum(F.size("words"))
    )
    num_segments, num_terms, num_words = totals_df.first()
    if not num_segments:
        return

    segment = F.floor(F.col("place") * F.col("segments") / F.col("size")).alias(
        "segment"
    )
    term_freqs = (
        items_df.select(
            "item", "segments", F.size("terms").alias("size"), F.posexplode("terms")
        )
        .withColumnsRenamed({"pos": "place", "col": "term"})
        .groupBy(
            "item", segment, "term", (F.col("size") / F.col("segments")).alias("length")
        )
        .agg(F.count("*").alias("tf"))
    )
    doc_freqs = term_freqs.groupBy("term").agg(F.count("*").alias("df"))
    idf = F.log1p((num_segments - F.col("df") + 0.5) / (F.col("df") + 0.5))
    length_norm = config.k1 * (
        1 - config.b + config.b * F.col("length") * num_segments / num_terms
    )
    impact = idf * F.col("tf") * (config.k1 + 1) / (F.col("tf") + length_norm)
    postings_df = join_summary(term_freqs, doc_freqs, "term").withColumn(
        "impact", impact
    )

    num_shards = math.ceil(num_words / config.words_per_index)
    for shard_id in range(num_shards):
        in_shard = F.pmod("item", F.lit(num_shards)) == shard_id
        yield _BenchmarkIndex(
            items_df.filter(in_shard)
            .select("item", "item_id", "question_words", "words")
            .toArrow(),
            postings_df.filter(in_shard)
            .select("item", "segment", "term", "impact")
            .toArrow(),
            config,
        )


def _analyze_benchmark_items(
    benchmark: DataFrame, config: LeakSearchConfig
) -> DataFrame:
    def tokenize(texts: pa.Array) -> list[pa.Array]:
        words = _words(texts)
        return [words.to_arrow(), words.ngrams(config.term_words).to_arrow()]

    items_df = benchmark.select(
        F.col("item_id").cast("long"),
        "question",
        F.concat_ws(" ", "question", "answer"),
    ).toDF("item_id", "question", "text")
    items_df = with_text_columns(
        items_df.distinct(),
        "question",
        "asked long",
        lambda texts: [_words(texts).sizes],
    )
    items_df = with_text_columns(
        items_df, "text", "words array<long>, terms array<long>", tokenize
    )
    num_words = F.size("words")
    return items_df.filter(
        num_words >= max(config.run_words, config.term_words)
    ).select(
        F.xxhash64("item_id", "question", "text").alias("item"),
        "item_id",
        F.coalesce(F.nullif("asked", num_words), F.ceil(0.75 * num_words)).alias(
            "question_words"
        ),
        "words",
        "terms",
        F.ceil(F.size("terms") / config.segment_terms).alias("segments"),
    )


class _BenchmarkIndex:
    """An inverted index over one shard of benchmark items, searched locally within a task."""

    def __init__(
        self, items: pa.Table, postings: pa.Table, config: LeakSearchConfig
    ) -> None:
        items = items.sort_by("item")
        postings = postings.sort_by(
            [(name, "ascending") for name in ("item", "segment", "term")]
        )
        item, segment, term, impact = (column.to_numpy() for column in postings.columns)
        self._search = config
        self._ids = items["item_id"].to_pylist()
        self._question_words = items["question_words"].to_numpy()
        self._words = RaggedArray.from_arrow(items["words"])

        item = np.searchsorted(items["item"].to_numpy(), item)
        is_segment_start = (np.diff(item, prepend=-1) != 0) | (
            np.diff(segment, prepend=-1) != 0
        )
        segment_ids = np.cumsum(is_segment_start) - 1
        self._items = item[is_segment_start]
        self._own_scores = np.bincount(segment_ids, impact)
        scaled_impacts = np.ceil(
            impact / self._own_scores[segment_ids] * _IMPACT_SCALE
        ).astype(np.int64)
        self._postings = BlockMaxIndex(
            term.view(np.uint64), segment_ids, scaled_impacts
        )

    def leaks(self, texts: pa.Array) -> list[list[tuple]]:
        """Return the verified leaks for each text."""
        words = _words(texts)
        stride = self._search.segment_terms
        candidates: dict[tuple[int, int], list[tuple[int, float]]] = {}
        for text_idx, passage_idx, item_idx, score in self._retrieve(words):
            candidates.setdefault((text_idx, item_idx), []).append((passage_idx, score))

        leaks = [[] for _ in range(len(words))]
        for (text_idx, item_idx), hits in candidates.items():
            passages, scores = zip(*hits)
            context = words[text_idx][
                max(min(passages) - 1, 0) * stride : (max(passages) + 3) * stride
            ]
            shared_mask = self._shared_words(item_idx, context)
            num_shared = int(shared_mask.sum())
            min_shared = self._search.min_overlap * len(shared_mask)
            if num_shared >= min(min_shared, self._search.enough_words):
                qa_masks = np.split(shared_mask, [self._question_words[item_idx]])
                overlaps = [mask.mean() if len(mask) else None for mask in qa_masks]
                leaks[text_idx].append(
                    (self._ids[item_idx], max(scores), num_shared, *overlaps)
                )
        return leaks

    def _retrieve(self, words: RaggedArray) -> Iterator[tuple[int, int, int, float]]:
        """Return the text index, passage index, item index and BM25 score of each segment hit."""
        terms = words.ngrams(self._search.term_words)
        stride = self._search.segment_terms
        num_passages = np.maximum(-(-terms.sizes // stride) - 1, 1)
        positions, term_ids = self._postings.look_up(terms.values)
        text_indices = np.searchsorted(terms.bounds, positions, side="right") - 1
        stride_indices = (positions - terms.bounds[text_indices]) // stride
        query_ids = (
            np.clip(
                [stride_indices - 1, stride_indices], 0, num_passages[text_indices] - 1
            )
            + sizes_to_offsets(num_passages)[text_indices]
        )

        threshold = max(math.ceil(self._search.min_score_share * _IMPACT_SCALE), 1)
        hits = self._postings.search(query_ids.ravel(), np.tile(term_ids, 2), threshold)
        hit_query_ids, segment_ids, scaled_scores = hits.T
        query_to_text, query_to_passage = expand_runs(num_passages)
        scores = scaled_scores / _IMPACT_SCALE * self._own_scores[segment_ids]
        return zip(
            query_to_text[hit_query_ids],
            query_to_passage[hit_query_ids],
            self._items[segment_ids],
            scores,
        )

    def _shared_words(self, item_idx: int, context: np.ndarray) -> np.ndarray:
        words = self._words[item_idx]
        question_len = self._question_words[item_idx]
        ngram_size = self._search.run_words
        shared_mask = _shared_ngram_mask(words, context, ngram_size)
        if 0 < len(words) - question_len < ngram_size:
            shared_mask[question_len:] |= _shared_ngram_mask(
                words[question_len:], context, len(words) - question_len
            )
        return shared_mask


def _shared_ngram_mask(
    words: np.ndarray, context: np.ndarray, ngram_size: int
) -> np.ndarray:
    combined = RaggedArray(
        np.concatenate([words, context]), sizes_to_offsets([len(words), len(context)])
    )
    ngrams = combined.ngrams(ngram_size)
    return window_coverage_mask(
        np.flatnonzero(np.isin(ngrams[0], ngrams[1])), ngram_size, len(words)
    )
