"""Document fingerprints based on polynomial prefix hashes (Karp and Rabin, 1987).

The hash of a span is the sum of `(code point + 1) * base ** offset` modulo a prime. A prefix-sum
array gives the hash of any span in constant time, so spans can be compared without rescanning
them, and a binary search finds the longest match between two texts. Hashes for two primes are
combined into 62 bits. Equality checks are probabilistic and do not resist crafted collisions.

All functions operate row by row on whole texts, without a shuffle. Null is treated as an empty
string, and positions are zero-based code point offsets.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from basketbook.functions.columns import ColumnOrName
from basketbook.llm.words import (
    to_struct_array,
    lengths_to_offsets,
    make_text_udf,
    iter_chunks,
)

# The two largest primes below 2**31, each with an arbitrary base.
_HASH_PARAMS = ((2_147_483_647, 1_583_458_089), (2_147_483_629, 911_382_323))
# Number of terms that can safely be summed in 64 bits before modular reduction.
_BLOCK_SIZE = 4096


def _modular_powers(base: int, count: int, prime: int) -> np.ndarray:
    powers = np.ones(1, np.uint64)
    while len(powers) < count:
        powers = np.concatenate(
            [powers, powers * pow(base, len(powers), prime) % prime]
        )
    return powers[:count]


class _PrefixArray:
    """Prefix hashes of a sequence modulo one prime, stored in blocks."""

    def __init__(self, symbols: np.ndarray, prime: int, base: int) -> None:
        num_blocks = len(symbols)
        base_inverse = pow(base, -1, prime)
        self._prime = prime
        self._within = symbols * _modular_powers(base, _BLOCK_SIZE, prime)
        np.cumsum(self._within, axis=1, out=self._within)
        self._shift = _modular_powers(pow(base, _BLOCK_SIZE, prime), num_blocks, prime)
        block_hashes = self._within[:, -1] % prime * self._shift % prime
        self._before = (np.cumsum(block_hashes) - block_hashes) % prime
        self._back_blocks = _modular_powers(
            pow(base_inverse, _BLOCK_SIZE, prime), num_blocks, prime
        )
        self._back_places = _modular_powers(base_inverse, _BLOCK_SIZE + 1, prime)[1:]

    def span(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Return the hash of the symbols from `start` (exclusive) to `end` (inclusive)."""
        block, offset = np.divmod(start, _BLOCK_SIZE)
        inverse_power = (
            self._back_blocks[block] * self._back_places[offset] % self._prime
        )
        return (
            (self._through(end) + self._prime - self._through(start))
            * inverse_power
            % self._prime
        )

    def _through(self, position: np.ndarray) -> np.ndarray:
        block, offset = np.divmod(position, _BLOCK_SIZE)
        partial_hash = self._within[block, offset] % self._prime * self._shift[block]
        return (self._before[block] + partial_hash) % self._prime


class PrefixHashes:
    """Prefix hashes for a batch of texts. Method arguments and results have one entry per text."""

    def __init__(self, texts: pa.Array) -> None:
        strings = texts.to_pylist()
        offsets = lengths_to_offsets([len(text) for text in strings])
        self._origins = offsets[:-1]
        self.lengths = np.diff(offsets)
        symbols = np.ones((offsets[-1] // _BLOCK_SIZE + 1, _BLOCK_SIZE), np.uint32)
        code_points = np.frombuffer("".join(strings).encode("utf-32-le"), "<u4")
        symbols.reshape(-1)[1 : offsets[-1] + 1] += code_points
        self._arrays = [
            _PrefixArray(symbols, prime, base) for prime, base in _HASH_PARAMS
        ]

    def span(self, start: np.ndarray | int, length: np.ndarray) -> np.ndarray:
        """Return the position-independent hash of a span of each text."""
        start = self._origins + start
        high, low = (array.span(start, start + length) for array in self._arrays)
        return high << 31 | low

    def fingerprints(self) -> pa.Array:
        """Return the length and hash of each whole text as a hex string."""
        pairs = zip(self.lengths.tolist(), self.span(0, self.lengths).tolist())
        return pa.array(
            [f"{length:08x}{value:016x}" for length, value in pairs], pa.string()
        )


def _longest_match_length(
    spans_match: Callable[[np.ndarray], np.ndarray], upper: np.ndarray
) -> np.ndarray:
    """Binary search for the longest match between each pair of spans, up to length `upper`."""
    lower = np.zeros_like(upper)
    while (lower < upper).any():
        mid = (lower + upper + 1) // 2
        is_match = spans_match(mid)
        lower = np.where(is_match, mid, lower)
        upper = np.where(is_match, upper, mid - 1)
    return lower


def fingerprint(text: ColumnOrName) -> Column:
    """Return a 24-digit hex fingerprint that is identical for equal texts."""
    return make_text_udf(lambda texts: PrefixHashes(texts).fingerprints(), "string")(
        text
    )


def compare(text: ColumnOrName, other: ColumnOrName) -> Column:
    """Compare two texts by their longest common prefix and suffix.

    Returns a struct with both fingerprints, the non-overlapping `common_prefix` and
    `common_suffix` lengths, and `likeness`: their sum divided by the length of the longer text,
    which is 1 only for equal texts.
    """
    schema = (
        "fingerprint string, other_fingerprint string,"
        "common_prefix long, common_suffix long, likeness double"
    )
    return make_text_udf(_compare_batch, schema)(text, other)


def _compare_batch(texts: pa.Array, others: pa.Array) -> pa.Array:
    left = PrefixHashes(texts)
    right = PrefixHashes(others)
    min_len = np.minimum(left.lengths, right.lengths)
    max_len = np.maximum(left.lengths, right.lengths)
    prefix = _longest_match_length(
        lambda n: left.span(0, n) == right.span(0, n), min_len
    )
    suffix = _longest_match_length(
        lambda n: left.span(left.lengths - n, n) == right.span(right.lengths - n, n),
        min_len - prefix,
    )
    return to_struct_array(
        fingerprint=left.fingerprints(),
        other_fingerprint=right.fingerprints(),
        common_prefix=prefix,
        common_suffix=suffix,
        likeness=np.where(max_len > 0, (prefix + suffix) / np.maximum(max_len, 1), 1.0),
    )


def common_extension(
    text: ColumnOrName,
    start: ColumnOrName,
    other: ColumnOrName,
    other_start: ColumnOrName,
) -> Column:
    """Return the common prefix length of `text[start:]` and `other[other_start:]` in code points.

    Two spans are equal if the result is at least their length. Returns 0 if either start
    position is null or out of bounds.
    """

    def compute_lengths(
        texts: pa.Array, starts: pa.Array, others: pa.Array, other_starts: pa.Array
    ) -> pa.Array:
        offsets = np.stack(
            [
                p.fill_null(-1).to_numpy().astype(np.int64)
                for p in (starts, other_starts)
            ]
        )
        lengths = []
        for left, right in iter_chunks(texts, others):
            lengths.append(
                _common_extension_batch(left, right, *offsets[:, : len(left)])
            )
            offsets = offsets[:, len(left) :]
        return pa.array(np.concatenate(lengths))

    return F.arrow_udf(compute_lengths, "long")(text, start, other, other_start)


def _common_extension_batch(
    texts: pa.Array, others: pa.Array, starts: np.ndarray, other_starts: np.ndarray
) -> np.ndarray:
    left = PrefixHashes(texts)
    right = PrefixHashes(others)
    max_len = np.minimum(left.lengths - starts, right.lengths - other_starts)
    valid = (starts >= 0) & (other_starts >= 0) & (max_len > 0)
    return _longest_match_length(
        lambda n: left.span(starts * valid, n) == right.span(other_starts * valid, n),
        max_len * valid,
    )
