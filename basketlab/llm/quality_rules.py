"""Quality rules: length and repetition checks, then a likelihood ratio against trusted text.

The ratio follows Xie et al., "Data Selection for Language Models via Importance Resampling"
(2023), but is normalized by text length and compared with a threshold instead of used to resample.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlab.llm.corpus import (
    broadcast,
    count_feature_buckets,
    join_on_doc_id,
    with_text_columns,
)
from basketlab.llm.words import (
    WHITESPACE_TOKEN_CLASSES,
    WORD_PUNCT_TOKEN_CLASSES,
    RaggedArray,
    TextBuffer,
    combine_hashes,
    window_coverage_mask,
)

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5

_LINE_BYTE_CLASSES = bytes(byte != ord("\n") for byte in range(256))
_UTF8_CONTINUATION = bytes(range(0x80, 0xC0))
_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
    " log_ratio double"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds and model settings for the quality filter.

    ``min_log_ratio`` is in nats per n-gram. Text that is equally likely under both models scores 0;
    the default is slightly lower so that a rare name or number does not make a short text fail.
    ``smoothing`` is the pseudocount added to each of the trusted model's ``2**bucket_bits`` buckets.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    min_log_ratio: float = -0.2
    bucket_bits: int = 16
    smoothing: float = 4.0


def apply_quality_rules(
    documents: DataFrame, trusted_ids: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute quality metrics over each document's full ``text`` and flag whether it passes.

    ``trusted_ids`` lists the ``doc_id`` of known good documents. The corpus is read twice: once
    to count n-grams and once to score. The following columns are added or replaced:

    - ``n_words`` and ``word_chars``: words (split on ASCII whitespace) and their total code points;
    - ``n_symbols``: characters in :data:`SYMBOLS`;
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: words covered by a five-word window that occurs more than once;
    - ``log_ratio``: the mean of log(P trusted / P corpus) over the text's n-grams;
    - ``base_failed``: whether the text has too few words or too many repeated words;
    - ``kept``: whether the text passes all rules.

    A null or empty text gets 0 for every metric and fails. A ratio equal to the threshold passes.
    Duplicate rows are all counted and get the same result, and a null id is never trusted. With no
    trusted text, every ratio is 0. Empty input produces an empty result.
    """
    broadcast_ratios = broadcast(
        documents.sparkSession, fit_log_ratios(documents, trusted_ids, rules)
    )

    def compute_metrics(strings: pa.Array) -> list[np.ndarray]:
        ngrams = _hash_ngrams(strings, rules.bucket_bits)
        log_ratio = ngrams.sums(broadcast_ratios.value[ngrams.values]) / np.maximum(
            ngrams.sizes, 1
        )
        return [*_compute_text_stats(TextBuffer.of(strings)), log_ratio]

    n_words = F.col("n_words")
    n_repeat_words = F.col("n_repeat_words")
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeat_percent * n_words
    )
    return (
        with_text_columns(documents, "text", _METRICS_SCHEMA, compute_metrics)
        .withColumn("base_failed", base_failed)
        .withColumn("kept", ~base_failed & (F.col("log_ratio") >= rules.min_log_ratio))
    )


def fit_log_ratios(
    documents: DataFrame, trusted_ids: DataFrame, rules: QualityRules
) -> np.ndarray:
    """Return log(P trusted / P corpus) for each n-gram bucket.

    Both multinomials assign the same fraction of their mass to smoothing, so a bucket with too
    few observations has a log ratio near 0 regardless of the sizes of the two datasets.
    """
    num_buckets = 1 << rules.bucket_bits
    trusted_flags = trusted_ids.select("doc_id").distinct().withColumn("flag", F.lit(1))
    flagged_texts = join_on_doc_id(
        documents.select("doc_id", "text"), trusted_flags, "left"
    ).fillna({"flag": 0})
    other_counts, trusted_counts = count_feature_buckets(
        flagged_texts,
        lambda strings: _hash_ngrams(strings, rules.bucket_bits),
        num_buckets,
    )
    if not trusted_counts.any():
        return np.zeros(num_buckets)
    corpus_counts = other_counts + trusted_counts
    epsilon = rules.smoothing / trusted_counts.sum()
    return np.log(trusted_counts / trusted_counts.sum() + epsilon) - np.log(
        corpus_counts / corpus_counts.sum() + epsilon
    )


def _hash_ngrams(strings: pa.Array, bucket_bits: int) -> RaggedArray:
    """Return each text's unigram and bigram hash buckets, over word and punctuation tokens."""
    tokens = TextBuffer.of(strings).tokens(WORD_PUNCT_TOKEN_CLASSES)
    return (
        tokens.ngrams(1)
        .bucketed(bucket_bits)
        .followed_by(tokens.ngrams(2).bucketed(bucket_bits))
    )


def _compute_text_stats(texts: TextBuffer) -> list[np.ndarray]:
    starts, ends = texts.spans(WHITESPACE_TOKEN_CLASSES)
    words = texts.hashed(starts, ends)
    return [
        words.sizes,
        words.sums(ends - starts) - texts.count(_UTF8_CONTINUATION),
        texts.count(SYMBOLS),
        _count_duplicate_lines(texts, starts),
        _count_repeated_words(words),
    ]


def _count_duplicate_lines(texts: TextBuffer, word_starts: np.ndarray) -> np.ndarray:
    starts, ends = texts.spans(_LINE_BYTE_CLASSES)
    has_word = np.searchsorted(word_starts, ends) > np.searchsorted(word_starts, starts)
    lines = texts.hashed(starts[has_word], ends[has_word])
    return lines.sizes - lines.distinct().sizes


def _count_repeated_words(words: RaggedArray) -> np.ndarray:
    windows = words.ngrams(REPEAT_WINDOW)
    window_ids = (
        pa.array(combine_hashes(windows.values, windows.owners()))
        .dictionary_encode()
        .indices
    )
    window_ids = window_ids.to_numpy()
    is_repeated = np.bincount(window_ids)[window_ids] > 1
    starts = np.flatnonzero(words.window_starts(REPEAT_WINDOW))[is_repeated]
    return words.sums(window_coverage_mask(starts, REPEAT_WINDOW, len(words.values)))
