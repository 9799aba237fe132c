"""MinHash signatures and Chosen Path trees, which route similar sets to the same node.

The trees follow Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join" (2018).
Each node samples ``1 / threshold`` signature positions on average and routes each of its sets to
one child per sampled position, keyed by the set's MinHash value at that position. A pair exactly at
the threshold therefore shares one child on average, while less similar pairs quickly diverge.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import count

import numpy as np

from basketlab.functions.draws import DEFAULT_SEED
from basketlab.llm.words import RaggedArray, combine_hashes, expand_runs, mix64

SIGNATURE_LENGTH = 128
# Number of tree levels traversed between shuffles.
LEVELS_PER_PASS = 4


@dataclass(frozen=True)
class ChosenPathForest:
    """Random trees for finding pairs with a Jaccard similarity of at least ``percent`` / 100.

    A node's sets are compared by brute force once at most ``leaf_size`` of them are unresolved, or
    after ``passes`` passes. The number of trees is chosen to find a pair with probability
    ``recall`` in the worst case: exactly at the threshold, and compared only after the last pass.
    """

    percent: int = 80
    recall: float = 0.999
    leaf_size: int = 256
    passes: int = 3
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        if not (0 < self.percent <= 100 and 0 < self.recall < 1):
            raise ValueError("percent must be in (0, 100] and recall in (0, 1)")

    @property
    def min_agreement(self) -> int:
        """The minimum number of matching MinHash values for a candidate pair.

        Pruning pairs below this cutoff uses up to 1% of the false negative budget.
        """
        cdf = np.cumsum(self._agreement_odds())
        return int(np.searchsorted(cdf, (1 - self.recall) / 100, side="right"))

    @property
    def trees(self) -> int:
        """The minimum number of trees needed to reach the target recall."""
        depth = self.passes * LEVELS_PER_PASS
        return next(n for n in count(1) if self.miss_rate(n, depth) <= 1 - self.recall)

    def miss_rate(self, num_trees: int, depth: int) -> float:
        """Return the false negative rate for a pair exactly at the threshold.

        A pair is missed if it is pruned or shares no node at ``depth``.
        """
        agreements = np.arange(SIGNATURE_LENGTH + 1)
        min_branches, p_extra = divmod(100 / self.percent, 1)
        p_collision = 1.0
        for _ in range(depth):
            p_diverge = 1 - p_collision * agreements / SIGNATURE_LENGTH
            p_collision = 1 - p_diverge**min_branches * (
                1 - p_extra + p_extra * p_diverge
            )
        p_miss = np.where(
            agreements < self.min_agreement, 1.0, (1 - p_collision) ** num_trees
        )
        return float(self._agreement_odds() @ p_miss)

    def signatures(self, sets: RaggedArray) -> np.ndarray:
        """Compute each set's MinHash signature, 16 bits per permutation. Empty sets get zeros."""
        multipliers = combine_hashes(
            mix64(np.arange(SIGNATURE_LENGTH, dtype=np.uint64) + 1), self.seed
        )
        elements = (sets.values >> 32).astype(np.uint32) | 1
        non_empty = np.flatnonzero(sets.sizes)
        starts = sets.bounds[non_empty]
        permuted = np.empty_like(elements)
        min_hashes = np.zeros((len(sets), SIGNATURE_LENGTH), dtype=np.uint32)
        for position, multiplier in enumerate(multipliers.astype(np.uint32) | 1):
            np.multiply(elements, multiplier, out=permuted)
            min_hashes[non_empty, position] = np.minimum.reduceat(permuted, starts)
        return (min_hashes >> 1).astype(np.uint16)

    def descend(
        self, signatures: np.ndarray, nodes: RaggedArray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Route each set one pass down from its ``nodes``.

        Returns parallel arrays of set indices and the ids of the nodes they reach.
        """
        set_indices = nodes.owners()
        node_ids = combine_hashes(nodes.values, self.seed)
        for _ in range(LEVELS_PER_PASS):
            uniform = (node_ids >> 40) / 2.0**24
            parents, branches = expand_runs(
                (100 / self.percent + uniform).astype(np.int64)
            )
            set_indices = set_indices[parents]
            branch_hashes = combine_hashes(node_ids[parents], branches)
            node_ids = combine_hashes(
                branch_hashes, signatures[set_indices, branch_hashes % SIGNATURE_LENGTH]
            )
        return set_indices, node_ids

    def _agreement_odds(self) -> np.ndarray:
        n, p = SIGNATURE_LENGTH, self.percent / 100
        return np.array(
            [math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)]
        )
