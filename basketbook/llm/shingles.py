"""Word shingling and exact comparison of shingle sets within a single task."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa

from basketbook.llm.words import NOT_SPACE, TokenizedTexts, hash_uint64, expand_ranges


@dataclass(frozen=True)
class JaccardSimilarity:
    """Shingle size (`words`) and minimum Jaccard similarity (`least`) for two texts to match.

    Texts are split on whitespace, with A-Z lowercased. A text shorter than the shingle size
    becomes a single shingle; a text with no words has no shingles and never matches. Shingles
    are identified by 64-bit hashes.
    """

    words: int = 5
    least: float = 0.8

    def __post_init__(self) -> None:
        if self.words < 1 or not 0.001 <= self.least <= 1:
            raise ValueError("words must be positive, and least from 0.001 to 1")

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as (numerator, denominator), to avoid rounding errors in comparisons."""
        return Fraction(self.least).limit_denominator(10_000).as_integer_ratio()

    def sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the sorted, distinct shingle hashes of each text."""
        words = TokenizedTexts(texts, NOT_SPACE)
        hashes = words.hashes()
        shingles = _hash_windows(hashes, self.words)
        for start, end in pairwise(words.bounds.tolist()):
            if end - start < self.words:
                yield _hash_windows(hashes[start:end], max(end - start, 1))
            else:
                ordered = np.sort(shingles[start : end - self.words + 1])
                yield ordered[np.concatenate([[True], ordered[1:] != ordered[:-1]])]


def _hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    num_windows = max(len(hashes) - width + 1, 0)
    window_hashes = hashes[:num_windows]
    for offset in range(1, width):
        window_hashes = (
            hash_uint64(window_hashes) + hashes[offset : offset + num_windows]
        )
    return window_hashes


class DeltaEncodedSets:
    """Shingle sets stored as symmetric differences (deltas) from a centroid.

    The centroid contains the shingles found in a majority of members, and its distance to each
    member is precomputed. A query scans only the posting lists of the shingles in its own delta.
    Results are exact for any query set, and cheap to compute for one close to the centroid.
    """

    def __init__(self, members: Sequence[np.ndarray]) -> None:
        shingles, counts = np.unique(np.concatenate(members), return_counts=True)
        self._centre = shingles[2 * counts > len(members)]
        deltas = [self._difference(member) for member in members]
        self._sizes = np.array([len(member) for member in members])
        self._centre_distances = np.array([len(delta) for delta in deltas])
        entries = np.concatenate(deltas)
        order = np.argsort(entries)
        self._entries = entries[order]
        self._owners = np.repeat(np.arange(len(members)), self._centre_distances)[order]

    def compare(self, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the intersection and union sizes of `shingles` with each member."""
        delta = self._difference(shingles)
        starts = np.searchsorted(self._entries, delta)
        lengths = np.searchsorted(self._entries, delta, "right") - starts
        delta_overlaps = np.bincount(
            self._owners[expand_ranges(starts, lengths)], minlength=len(self._sizes)
        )
        distances = self._centre_distances + len(delta) - 2 * delta_overlaps
        intersection_sizes = (self._sizes + len(shingles) - distances) // 2
        return intersection_sizes, intersection_sizes + distances

    def _difference(self, shingles: np.ndarray) -> np.ndarray:
        return np.setxor1d(shingles, self._centre, assume_unique=True)
