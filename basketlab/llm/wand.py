"""An inverted index that finds all entries whose score for a query meets a threshold.

Search uses the block-max WAND algorithm from Ding and Suel, "Faster Top-k Document Retrieval Using
Block-Max Indexes" (2011). Each step is vectorized with NumPy across the cursors of a query batch.
"""

from __future__ import annotations

import numpy as np

from basketlab.llm.words import sizes_to_offsets, expand_runs

POSTINGS_PER_BLOCK = 16


class BlockMaxIndex:
    """Posting lists with integer impacts. An entry's score sums its impacts for the query's terms.

    A posting's key is ``term_id * stride + entry``, so one sorted array holds all posting lists
    and a single binary search advances any cursor. Each list ends with a sentinel entry.
    """

    def __init__(
        self, terms: np.ndarray, entries: np.ndarray, impacts: np.ndarray
    ) -> None:
        self._vocabulary, term_ids = np.unique(terms, return_inverse=True)
        self._sentinel = int(entries.max(initial=0)) + 1
        self._stride = self._sentinel + 1
        sentinel_keys = np.arange(len(self._vocabulary)) * self._stride + self._sentinel
        keys = np.concatenate([term_ids * self._stride + entries, sentinel_keys])
        order = np.argsort(keys)
        self._keys = keys[order]
        self._impacts = np.concatenate([impacts, np.zeros_like(sentinel_keys)])[order]

        list_lengths = np.bincount(term_ids) + 1
        self._list_starts = sizes_to_offsets(list_lengths)[:-1]
        self._list_max = np.maximum.reduceat(self._impacts, self._list_starts)
        block_starts = np.flatnonzero(
            expand_runs(list_lengths)[1] % POSTINGS_PER_BLOCK == 0
        )
        self._block_max = np.maximum.reduceat(self._impacts, block_starts)
        self._block_last = np.maximum.reduceat(self._keys, block_starts)

    def look_up(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and term ids of the ``terms`` that are in the vocabulary."""
        term_ids = np.searchsorted(self._vocabulary, terms)
        positions = np.flatnonzero(term_ids < len(self._vocabulary))
        positions = positions[self._vocabulary[term_ids[positions]] == terms[positions]]
        return positions, term_ids[positions]

    def search(
        self, query_ids: np.ndarray, term_ids: np.ndarray, threshold: int
    ) -> np.ndarray:
        """Return a (query, entry, score) row for each score at or above the positive ``threshold``.

        Query ``query_ids[i]`` contains term ``term_ids[i]``. Each query's terms are deduplicated.
        """
        vocab_size = max(len(self._vocabulary), 1)
        pairs = np.sort(query_ids * vocab_size + term_ids)
        query, term = np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], vocab_size)
        cursor = self._list_starts[term]
        hits = [np.empty((0, 3), dtype=np.int64)]
        while len(query):
            query, cursor, step_hits = self._step(query, cursor, threshold)
            hits.append(step_hits)
        return np.concatenate(hits)

    def _step(
        self, query: np.ndarray, cursor: np.ndarray, threshold: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Process each query's next pivot. Return the remaining queries and cursors, and the hits."""
        order = np.argsort(
            query * self._stride + self._keys[cursor] % self._stride, kind="stable"
        )
        cursor = cursor[order]
        term, entry = np.divmod(self._keys[cursor], self._stride)
        is_query_start = np.diff(query, prepend=-1) > 0
        query_starts = np.flatnonzero(is_query_start)
        query_idx = np.cumsum(is_query_start) - 1

        # No entry before the pivot occurs in enough posting lists to reach the threshold.
        cumulative_bound = sizes_to_offsets(self._list_max[term])
        reaches_threshold = (
            cumulative_bound[1:] - cumulative_bound[query_starts][query_idx]
            >= threshold
        )
        pivot = np.minimum.reduceat(
            np.where(reaches_threshold, entry, self._sentinel), query_starts
        )
        is_active = (pivot[query_idx] < self._sentinel) & (entry < self._sentinel)
        lead_idx = np.flatnonzero(is_active & (entry <= pivot[query_idx]))
        lead_query = query_idx[lead_idx]
        base_key = term[lead_idx] * self._stride

        # Block maxima give an upper bound on the pivot's score without reading any postings.
        block = np.searchsorted(self._block_last, base_key + pivot[lead_query])
        is_candidate = (
            np.bincount(lead_query, self._block_max[block], len(query_starts))
            >= threshold
        )
        pivot_keys = (base_key + pivot[lead_query])[is_candidate[lead_query]]
        posting = np.searchsorted(self._keys, pivot_keys)
        impact = np.where(self._keys[posting] == pivot_keys, self._impacts[posting], 0)
        score = np.bincount(
            lead_query[is_candidate[lead_query]], impact, len(query_starts)
        ).astype(np.int64)
        hits = np.column_stack([query[query_starts], pivot, score])[score >= threshold]

        # If the bound is below the threshold, skip until a block ends or another list contributes.
        entry[lead_idx] = np.minimum(
            self._block_last[block] - base_key + 1, self._sentinel
        )
        next_entry = np.where(
            is_candidate, pivot + 1, np.minimum.reduceat(entry, query_starts)
        )
        cursor[lead_idx] = np.searchsorted(
            self._keys, base_key + next_entry[lead_query]
        )
        return query[is_active], cursor[is_active], hits
