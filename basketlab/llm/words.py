"""Tokenize a batch of texts into 64-bit word and n-gram hashes stored in flat NumPy arrays.

Operating on the batch's UTF-8 bytes avoids creating a Python object per word. The collision
probability for two distinct words or n-grams is about 1 in 2^64.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(9)], dtype=np.uint64
)


def _build_byte_classes(punctuation: int) -> bytes:
    overrides = dict.fromkeys(string.whitespace, 0) | dict.fromkeys(
        string.punctuation, punctuation
    )
    return bytes(overrides.get(chr(byte), 1) for byte in range(256))


# Tokenizer lookup tables. A token is a maximal run of bytes of one class; class 0 is skipped.
WHITESPACE_TOKEN_CLASSES = _build_byte_classes(punctuation=1)
WORD_TOKEN_CLASSES = _build_byte_classes(punctuation=0)
WORD_PUNCT_TOKEN_CLASSES = _build_byte_classes(punctuation=2)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each input bit affects every output bit."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def combine_hashes(hashes: np.ndarray, others: np.ndarray | int) -> np.ndarray:
    """Combine ``hashes`` and ``others`` element-wise into order-sensitive hashes."""
    return mix64(
        hashes * _HASH_MULTIPLIER + np.asarray(others).astype(np.uint64, copy=False)
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_runs(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and its position within that run."""
    run_ids = np.repeat(np.arange(len(sizes)), sizes)
    return run_ids, np.arange(len(run_ids)) - sizes_to_offsets(sizes)[run_ids]


def window_coverage_mask(starts: np.ndarray, width: int, length: int) -> np.ndarray:
    """Return a mask of ``length`` positions, true inside windows of ``width`` at ``starts``."""
    mask = np.zeros(length, dtype=bool)
    for offset in range(width):
        mask[starts + offset] = True
    return mask


@dataclass(frozen=True)
class RaggedArray:
    """One variable-length sequence per text; text ``i`` has ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        return self.values[self.bounds[index] : self.bounds[index + 1]]

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the sequence that each value belongs to."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def sums(self, amounts: np.ndarray) -> np.ndarray:
        """Sum ``amounts``, which has one entry per value, within each sequence."""
        totals = np.zeros(
            len(self), dtype=np.int64 if amounts.dtype == bool else amounts.dtype
        )
        non_empty = np.flatnonzero(self.sizes)
        totals[non_empty] = np.add.reduceat(
            amounts, self.bounds[non_empty], dtype=totals.dtype
        )
        return totals

    def window_starts(self, width: int) -> np.ndarray:
        """Return a mask of the start positions where ``width`` values fit within one sequence."""
        mask = np.ones(len(self.values), dtype=bool)
        for offset in range(1, width):
            mask[self.bounds[1:][self.sizes >= offset] - offset] = False
        return mask

    def ngrams(self, width: int) -> RaggedArray:
        """Hash each window of ``width`` consecutive values. Shorter sequences yield no n-grams."""
        rolling_hashes = self.values.copy()
        for offset in range(1, width):
            rolling_hashes *= _HASH_MULTIPLIER
            rolling_hashes[:-offset] += self.values[offset:]
        counts = np.maximum(self.sizes - width + 1, 0)
        return RaggedArray(
            mix64(rolling_hashes[self.window_starts(width)]), sizes_to_offsets(counts)
        )

    def padded(self, width: int) -> RaggedArray:
        """Right-pad non-empty sequences with zeros to a minimum length of ``width``."""
        pad_sizes = np.where(self.sizes > 0, np.maximum(width - self.sizes, 0), 0)
        values = np.insert(self.values, np.repeat(self.bounds[1:], pad_sizes), 0)
        return RaggedArray(values, sizes_to_offsets(self.sizes + pad_sizes))

    def followed_by(self, other: RaggedArray) -> RaggedArray:
        """Concatenate each sequence with the corresponding sequence in ``other``."""
        sizes = np.column_stack([self.sizes, other.sizes]).ravel()
        from_self = np.repeat(np.tile([True, False], len(self)), sizes)
        values = np.empty(len(from_self), dtype=self.values.dtype)
        values[from_self], values[~from_self] = self.values, other.values
        return RaggedArray(values, self.bounds + other.bounds)

    def bucketed(self, bits: int) -> RaggedArray:
        """Map each hash to one of ``2**bits`` bucket indices."""
        return RaggedArray((self.values >> (64 - bits)).astype(np.int32), self.bounds)

    def distinct(self) -> RaggedArray:
        """Sort and deduplicate each sequence."""
        values = self.values.copy()
        for start, end in pairwise(self.bounds.tolist()):
            values[start:end].sort()
        is_first = np.ones(len(values), dtype=bool)
        is_first[1:] = values[1:] != values[:-1]
        is_first[self.bounds[:-1][self.sizes > 0]] = True
        return RaggedArray(values[is_first], sizes_to_offsets(self.sums(is_first)))

    def to_arrow(self) -> pa.ListArray:
        """Convert to Arrow lists of signed integers, since Spark has no unsigned types."""
        signed = self.values.view(f"i{self.values.itemsize}")
        return pa.ListArray.from_arrays(pa.array(self.bounds, pa.int32()), signed)

    @classmethod
    def from_arrow(cls, column: pa.ChunkedArray) -> RaggedArray:
        """Build a ragged array from an Arrow list column; the inverse of :meth:`to_arrow`."""
        lists = column.combine_chunks()
        signed = lists.flatten().to_numpy()
        return cls(
            signed.view(f"u{signed.itemsize}"),
            sizes_to_offsets(lists.value_lengths().to_numpy()),
        )


@dataclass(frozen=True)
class TextBuffer:
    """A contiguous byte buffer of texts, each followed by one terminator byte."""

    data: bytes
    bounds: np.ndarray

    @classmethod
    def of(cls, strings: pa.Array, terminator: bytes = b"\n") -> TextBuffer:
        """Build a buffer from an Arrow string array, treating nulls as empty strings."""
        binary_type = pa.large_binary()
        empty = pa.scalar(b"", binary_type)
        suffix = pa.scalar(terminator, binary_type)
        terminated = pc.binary_join_element_wise(
            strings.cast(binary_type).fill_null(empty), empty, suffix
        )
        bounds = sizes_to_offsets(pc.binary_length(terminated).to_numpy())
        return cls(
            (
                terminated.buffers()[2][: bounds[-1]].to_pybytes()
                if len(terminated)
                else b""
            ),
            bounds,
        )

    def lower(self) -> TextBuffer:
        """Lowercase ASCII letters, leaving all other characters unchanged."""
        return TextBuffer(self.data.lower(), self.bounds)

    def codes(self, table: bytes | None = None) -> np.ndarray:
        """Return the bytes as an array, translated through ``table`` if one is given."""
        return np.frombuffer(
            self.data.translate(table) if table else self.data, dtype=np.uint8
        )

    def count(self, byte_set: bytes) -> np.ndarray:
        """Count the bytes of each text that are in ``byte_set``."""
        positions = np.flatnonzero(
            self.codes(bytes(b in byte_set for b in range(256))).view(bool)
        )
        return np.diff(np.searchsorted(positions, self.bounds))

    def spans(self, classes: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of every token. The terminator must be in class 0."""
        class_ids = self.codes(classes)
        ends = np.flatnonzero(class_ids[1:] != class_ids[:-1]) + 1
        starts = np.concatenate([[0], ends])[:-1]
        is_token = class_ids[starts] != 0
        return starts[is_token], ends[is_token]

    def hashed(self, starts: np.ndarray, ends: np.ndarray) -> RaggedArray:
        """Hash each span in 8-byte chunks and group by text. Spans must be in ascending order."""
        chunks = np.ndarray(len(self.data), "<u8", self.data + bytes(8), strides=(1,))
        lengths = ends - starts
        hashes = mix64(
            chunks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        ) + lengths.view(np.uint64)

        long_spans = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_spans] - 1) // 8
        span_idx, chunk_idx = expand_runs(tail_counts)
        offsets = starts[long_spans][span_idx] + 8 * (chunk_idx + 1)
        tail_hashes = mix64(
            chunks[offsets]
            & _LOW_BYTE_MASKS[np.minimum(ends[long_spans][span_idx] - offsets, 8)]
        )
        hashes[long_spans] += np.add.reduceat(
            combine_hashes(tail_hashes, chunk_idx + 1),
            sizes_to_offsets(tail_counts)[:-1],
        )
        return RaggedArray(hashes, np.searchsorted(starts, self.bounds))

    def tokens(self, classes: bytes) -> RaggedArray:
        """Tokenize each text and return its token hashes in order."""
        return self.hashed(*self.spans(classes))
