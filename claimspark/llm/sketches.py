"""Shingle sets, their bottom-k sketches, and near-duplicate linking within a task."""

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa

from claimspark.llm.components import merge_labels
from claimspark.llm.tasks import sizes_to_offsets
from claimspark.llm.words import extend_hashes, tokenize_on_whitespace


@dataclass(frozen=True)
class SimilarityRule:
    """The near-duplicate threshold and the sketch parameters used to find candidate pairs.

    Texts are linked if the Jaccard similarity of their shingle sets is at least ``min_percent``. A
    sketch is the ``sketch_size`` smallest shingle hashes. ``miss_rate`` bounds the false negative
    probability for a pair exactly at the threshold; it falls steeply for more similar pairs, and
    pairs whose shingles all fit in one sketch are never missed.
    """

    shingle_words: int = 5
    min_percent: int = 80
    sketch_size: int = 64
    miss_rate: float = 1e-7

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.min_percent <= 100
            or self.min_overlap < 1
        ):
            raise ValueError(
                "Give a percentage that a sketch of this size can tell from zero."
            )

    @cached_property
    def min_overlap(self) -> int:
        """Minimum number of shared hashes in a union's full sketch, from the binomial tail."""
        size, p = self.sketch_size, self.min_percent / 100
        pmf = (math.comb(size, n) * p**n * (1 - p) ** (size - n) for n in range(size))
        return sum(tail <= self.miss_rate for tail in accumulate(pmf))

    def shingle_sets(self, texts: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
        """Return each text's sorted, distinct 64-bit shingle hashes. A short text is one shingle."""
        words = tokenize_on_whitespace(texts)
        lookahead = self.shingle_words - 1
        padded, starts = words.padded(0, lookahead)
        hashes = np.zeros(max(len(padded) - lookahead, 0), np.uint64)
        for offset in range(self.shingle_words):
            hashes = extend_hashes(hashes, padded[offset : offset + len(hashes)])
        sizes = np.maximum(words.counts - lookahead, words.counts > 0)
        sets = []
        for start, size in zip(starts.tolist(), sizes.tolist()):
            sorted_hashes = np.sort(hashes[start : start + size])
            is_first = np.ones(size, bool)
            is_first[1:] = sorted_hashes[1:] != sorted_hashes[:-1]
            sets.append(sorted_hashes[is_first])
        return sets


class SimilarityLinker:
    """Links similar sets in a bounded collection, skipping pairs that are already connected.

    ``labels[i]`` is the index of the first set known to be in the same component as set ``i``.
    """

    def __init__(
        self, rule: SimilarityRule, sets: list[np.ndarray], labels: np.ndarray
    ):
        self.labels, self._rule = labels, rule
        self._sizes = np.array([len(shingles) for shingles in sets])
        # Dense ranks preserve hash order and can index a lookup table of probe set positions.
        hashes, ranks = np.unique(np.concatenate(sets), return_inverse=True)
        self._sets = [
            ranks[start:stop] for start, stop in pairwise(sizes_to_offsets(self._sizes))
        ]
        self._place_in_guest = np.zeros(len(hashes) + 1, np.int32)
        self._sketches = np.full((len(sets), rule.sketch_size), len(hashes))
        for sketch, shingles in zip(self._sketches, self._sets):
            sketch[: len(shingles)] = shingles[: rule.sketch_size]

    def link(self, probe: int, num_candidates: int) -> None:
        """Link the set at index ``probe`` to each similar set in the first ``num_candidates``."""
        candidates = np.flatnonzero(self.labels[:num_candidates] != self.labels[probe])
        if not len(candidates):
            return
        self._place_in_guest[self._sets[probe]] = np.arange(1, self._sizes[probe] + 1)
        candidates = self._likely_first(probe, candidates)
        batch_size = 1
        while len(candidates):
            matches = candidates[:batch_size][
                self._are_similar(probe, candidates[:batch_size])
            ]
            merge_labels(self.labels, matches, np.full(len(matches), probe))
            candidates = candidates[batch_size:]
            batch_size = batch_size * 16
            candidates = candidates[self.labels[candidates] != self.labels[probe]]
        self._place_in_guest[self._sets[probe]] = 0

    def _likely_first(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        """Filter candidates by the union's sketch and sort by descending estimated similarity."""
        rule = self._rule
        positions = self._place_in_guest[self._sketches[candidates]]
        in_both = (positions > 0) & (positions <= rule.sketch_size)
        union_positions = (
            positions + np.arange(1, rule.sketch_size + 1) - in_both.cumsum(axis=1)
        )
        overlaps = (in_both & (union_positions <= rule.sketch_size)).sum(axis=1)
        max_sizes = np.maximum(self._sizes[candidates], self._sizes[probe])
        is_likely = (overlaps >= rule.min_overlap) | (
            100 * overlaps >= rule.min_percent * max_sizes
        )
        return candidates[is_likely][np.argsort(-overlaps[is_likely], kind="stable")]

    def _are_similar(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        """Return a mask of the candidates whose exact Jaccard similarity meets the threshold."""
        sizes = self._sizes[candidates]
        in_both = (
            self._place_in_guest[np.concatenate([self._sets[i] for i in candidates])]
            > 0
        )
        overlaps = np.add.reduceat(
            in_both, sizes_to_offsets(sizes)[:-1], dtype=np.int64
        )
        return 100 * overlaps >= self._rule.min_percent * (
            sizes + self._sizes[probe] - overlaps
        )
