"""Exact set membership test, evaluated as a column expression instead of a join.

Implements the filter cascade of Larisch et al., "CRLite" (2017). Level 0 is a Bloom filter of the
member keys. Level 1 holds the false positives of level 0 within a known universe, level 2 the
member keys that are false positives of level 1, and so on until none remain. Filters are built and
probed using only built-in DataFrame functions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlab.plans.staging import materialize

# Gives a false positive rate of about 1% per level.
BITS_PER_KEY = 10
NUM_HASHES = 4

_MAX_LEVELS = 64


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter stored as 64-bit words. ``salt`` makes the levels of a cascade independent."""

    salt: int
    words: tuple[int, ...]

    @classmethod
    def of(cls, keys_df: DataFrame, num_keys: int, salt: int) -> BloomFilter:
        """Build a filter from the ``num_keys`` values in the ``key`` column."""
        words = [0] * math.ceil(num_keys * BITS_PER_KEY / 64)
        probes = [
            F.struct(*probe) for probe in _bit_positions(F.col("key"), salt, len(words))
        ]
        bits_df = keys_df.select(F.inline(F.array(*probes)))
        words_df = bits_df.groupBy("word").agg(F.bit_or(F.expr("shiftleft(1L, bit)")))
        for word_idx, value in words_df.collect():
            words[word_idx] = value
        return cls(salt, tuple(words))

    def may_contain(self, key: Column) -> Column:
        # A single string is far cheaper to serialize and analyze than one literal per word, and
        # it is constant-folded once.
        words = F.split(F.lit(",".join(map(str, self.words))), ",").cast("array<long>")
        probes = _bit_positions(key, self.salt, len(self.words))
        return reduce(
            and_,
            [F.bit_get(F.get(words, word_idx), bit) == 1 for word_idx, bit in probes],
        )


@dataclass(frozen=True)
class BloomCascade:
    """A sequence of Bloom filters that alternate between member and non-member keys."""

    levels: tuple[BloomFilter, ...]

    @classmethod
    def build(
        cls, members_df: DataFrame, universe_df: DataFrame, max_keys: int
    ) -> BloomCascade:
        """Build a cascade that is exact for the non-null ``key`` values of either DataFrame.

        The universe is scanned once and may contain duplicates; only keys that pass level 0 are
        shuffled. Raises :class:`LevelTooLargeError` instead of collecting a filter with more than
        ``max_keys`` keys.
        """
        levels: list[BloomFilter] = []
        included_df = materialize(members_df.select("key").dropna().distinct())
        excluded_df = universe_df.select("key").dropna()
        while num_keys := included_df.count():
            if num_keys > max_keys:
                raise LevelTooLargeError(num_keys)
            if len(levels) == _MAX_LEVELS:
                raise RuntimeError("listed and unlisted keys could not be told apart")
            levels.append(BloomFilter.of(included_df, num_keys, salt=len(levels)))
            false_positives_df = excluded_df.filter(
                levels[-1].may_contain(F.col("key"))
            )
            if len(levels) == 1:
                false_positives_df = false_positives_df.distinct().join(
                    included_df, "key", "left_anti"
                )
            included_df, excluded_df = materialize(false_positives_df), included_df
        return cls(tuple(levels))

    def contains(self, key: Column) -> Column:
        """Test membership: the first level to reject a member key is a level of non-members."""
        result = F.lit(False)
        for level in reversed(self.levels):
            result = level.may_contain(key) & ~result
        return result


class LevelTooLargeError(ValueError):
    """Raised when a cascade level would exceed the key limit. ``keys`` is its key count."""

    def __init__(self, num_keys: int) -> None:
        super().__init__(f"a level of the cascade would hold {num_keys} keys")
        self.keys = num_keys


def _bit_positions(
    key: Column, salt: int, num_words: int
) -> list[tuple[Column, Column]]:
    hashes = [F.xxhash64(F.lit(salt * NUM_HASHES + i), key) for i in range(NUM_HASHES)]
    return [
        (
            (F.shiftrightunsigned(hash_col, 6) % num_words).cast("int").alias("word"),
            hash_col.bitwiseAND(63).cast("int").alias("bit"),
        )
        for hash_col in hashes
    ]
