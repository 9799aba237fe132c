"""A Bloom filter on keys, used to identify non-matching rows before a shuffle."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The filter uses at most 32 MB. Its false positive rate is below 1% for up to 16 million keys and
# nearly 50% at this limit.
MAX_BLOOM_FILTER_KEYS = 1 << 27
_MAX_WORDS = 1 << 22
_KEYS_PER_WORD = 4


def build_bloom_filter(
    keys_df: DataFrame, keys: Sequence[Column | str], num_keys: int
) -> Column:
    """Return a Bloom filter predicate on ``keys``, built from the ``num_keys`` rows of ``keys_df``.

    The predicate may give false positives but no false negatives, and is never null. Each key sets
    three bits in one 64-bit word, so a membership test needs a single memory read. The key columns
    being tested must have the same types as those in ``keys_df``.
    """
    words = np.zeros(min(num_keys // _KEYS_PER_WORD + 1, _MAX_WORDS), dtype=np.int64)
    key_hash = F.xxhash64(*keys)
    word_index = (F.shiftrightunsigned(key_hash, 18) % len(words)).cast("int")
    mask = (
        _bit_mask(key_hash, 0)
        .bitwiseOR(_bit_mask(key_hash, 6))
        .bitwiseOR(_bit_mask(key_hash, 12))
    )

    nonzero_words = (
        keys_df.groupBy(word_index.alias("place"))
        .agg(F.bit_or(mask).alias("bits"))
        .toArrow()
    )
    words[nonzero_words["place"].to_numpy()] = nonzero_words["bits"].to_numpy()
    # Use a scalar subquery, because a literal would be printed in every description of the plan.
    words_subquery = keys_df.sparkSession.createDataFrame(
        pa.table({"words": [words]})
    ).scalar()
    return F.get(words_subquery, word_index).bitwiseAND(mask) == mask


def build_bloom_filter_from_table(
    keys_df: DataFrame, keys: Sequence[Column | str]
) -> Column:
    """Count the rows of a materialized table and call :func:`build_bloom_filter` on it.

    Above ``MAX_BLOOM_FILTER_KEYS`` the filter is ineffective, so the predicate is always true.
    """
    num_keys = keys_df.count()
    return (
        build_bloom_filter(keys_df, keys, num_keys)
        if num_keys <= MAX_BLOOM_FILTER_KEYS
        else F.lit(True)
    )


def _bit_mask(key_hash: Column, shift: int) -> Column:
    bit_index = F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
