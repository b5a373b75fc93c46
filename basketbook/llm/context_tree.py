"""Context-tree weighting over bytes (Willems, Shtarkov and Tjalkens, 1995).

A byte is decomposed into eight binary decisions, each with a context tree over the preceding
bytes, most recent first. Every node averages its Krichevsky-Trofimov (KT) estimate with the
product of its children. For a fixed training corpus, a bit's probability is therefore a mixture
of the estimates at all depths, each weighted by how well it compresses that corpus.

A gram is a byte and its context, packed into one integer with the oldest byte lowest. The trees
are partitioned by the two most recent context bytes. Subtrees are computed on the executors, and
only their aggregates, at most 65,536 nodes, are collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketbook.functions.chance import hash_bucket
from basketbook.llm.words import lengths_to_offsets, sliding_uint64_view, to_utf8_bytes

_SPLIT_DEPTH = 2
_GRAMS_PER_GROUP = 8192
# This byte never occurs in UTF-8. It pads the context before a text and marks the text's end.
_BOUNDARY_BYTE = b"\xff"


def grams_of(texts: pa.Array, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a gram for each byte and end marker, with A-Z lowercased, and the text offsets."""
    encoded = to_utf8_bytes(texts)
    data = (_BOUNDARY_BYTE * depth).join([b"", *encoded, _BOUNDARY_BYTE * 8]).lower()
    offsets = lengths_to_offsets([len(text) + 1 for text in encoded])
    lengths = np.column_stack(
        [np.diff(offsets), np.full(len(encoded), depth - 1)]
    ).ravel()
    valid_mask = np.repeat(np.tile([True, False], len(encoded)), lengths)
    grams = sliding_uint64_view(data)[: len(valid_mask)] & np.uint64(
        (1 << 8 * (depth + 1)) - 1
    )
    return grams[valid_mask].view(np.int64), offsets


def compute_code_lengths(grams: DataFrame, depth: int) -> DataFrame:
    """Return the code length in bits, as `value`, of each gram (`key`, training `count`, `uses`)."""
    if not _SPLIT_DEPTH <= depth <= 6:
        raise ValueError("depth must be from 2 to 6")
    recent_context = F.shiftright("key", 8 * (depth - _SPLIT_DEPTH)) % (
        1 << 8 * _SPLIT_DEPTH
    )
    bucket = hash_bucket(recent_context, grams.count() // _GRAMS_PER_GROUP + 1)
    subtrees = grams.withColumn("group", bucket).groupBy("group")

    def compute_subtree_roots(group: pa.Table) -> pa.Table:
        levels = [level for level, *_ in _build_subtrees(group, depth)]
        nodes, (zeros, ones), log_probs, _ = (
            np.concatenate(arrays, axis=-1) for arrays in zip(*levels)
        )
        return pa.table(
            {"parent": nodes >> 8, "zeros": zeros, "ones": ones, "coded": log_probs}
        )

    parent_totals = (
        subtrees.applyInArrow(
            compute_subtree_roots,
            "parent long, zeros double, ones double, coded double",
        )
        .groupBy("parent")
        .sum("zeros", "ones", "coded")
        .toArrow()
    )
    parents, zeros, ones, log_probs = (
        column.to_numpy() for column in parent_totals.sort_by("parent").columns
    )
    first_level = _TreeLevel.of(parents, np.stack([zeros, ones]), log_probs)
    root_level, root_idx = first_level.above()

    def score_grams(group: pa.Table) -> pa.Table:
        code_lengths = np.zeros(len(group))
        for level, node_idx, bit, probs in _build_subtrees(group, depth):
            node_idx = np.searchsorted(first_level.nodes, level.nodes >> 8)[node_idx]
            code_lengths -= np.log2(
                root_level.mix(
                    root_idx[node_idx], bit, first_level.mix(node_idx, bit, probs)
                )
            )
        return pa.table(
            {"key": group["key"], "uses": group["uses"], "value": code_lengths}
        )

    return subtrees.applyInArrow(score_grams, "key long, uses long, value double")


class _TreeLevel(NamedTuple):
    """The sorted `nodes` at one depth, each encoded as a decision followed by a context.

    `coded` is the log of a node's weighted probability. `trust` is its mixture weight: the
    fraction of that probability from the node's own KT estimate rather than its children.
    """

    nodes: np.ndarray
    counts: np.ndarray
    coded: np.ndarray
    trust: np.ndarray

    @classmethod
    def of(
        cls, nodes: np.ndarray, counts: np.ndarray, child_log_probs: np.ndarray | None
    ) -> _TreeLevel:
        zeros, ones = counts
        kt_log_probs = (
            _log_gamma(zeros + 0.5)
            + _log_gamma(ones + 0.5)
            - _log_gamma(zeros + ones + 1)
        )
        kt_log_probs -= math.log(math.pi)
        if child_log_probs is None:
            return cls(nodes, counts, kt_log_probs, np.ones(len(nodes)))
        log_sum = np.logaddexp(kt_log_probs, child_log_probs)
        return cls(nodes, counts, log_sum - math.log(2), np.exp(kt_log_probs - log_sum))

    def above(self) -> tuple[_TreeLevel, np.ndarray]:
        """Return the parent level (one less context byte) and each node's parent index in it."""
        nodes, parent_idx = np.unique(self.nodes >> 8, return_inverse=True)
        *counts, child_log_probs = (
            np.bincount(parent_idx, values) for values in (*self.counts, self.coded)
        )
        return _TreeLevel.of(nodes, np.stack(counts), child_log_probs), parent_idx

    def mix(
        self, node_idx: np.ndarray, bit: np.ndarray, child_probs: np.ndarray | float
    ) -> np.ndarray:
        """Mix each node's KT estimate for `bit` with the probability from the child level."""
        kt_estimate = (self.counts[bit, node_idx] + 0.5) / (
            self.counts[:, node_idx].sum(axis=0) + 1
        )
        return child_probs + self.trust[node_idx] * (kt_estimate - child_probs)


def _build_subtrees(grams: pa.Table, depth: int) -> Iterator[tuple]:
    """Yield the split level and each gram's node index, bit and probability, per bit position."""
    keys = grams["key"].to_numpy()
    counts = grams["count"].to_numpy()
    symbols, contexts = np.divmod(keys, 1 << 8 * depth)
    for bit_pos in range(7, -1, -1):
        decision, bit = (256 + symbols) >> bit_pos + 1, symbols >> bit_pos & 1
        nodes, node_idx = np.unique(
            decision << 8 * depth | contexts, return_inverse=True
        )
        bit_counts = np.stack(
            [np.bincount(node_idx, counts * (bit == value)) for value in (0, 1)]
        )
        level = _TreeLevel.of(nodes, bit_counts, None)
        probs = level.mix(node_idx, bit, 0.0)
        for _ in range(depth - _SPLIT_DEPTH):
            level, parent_idx = level.above()
            node_idx = parent_idx[node_idx]
            probs = level.mix(node_idx, bit, probs)
        yield level, node_idx, bit, probs


def _log_gamma(values: np.ndarray) -> np.ndarray:
    """Approximate log-gamma with Stirling's series, shifted by 10 for about 12-digit accuracy."""
    shifted = values + 10.0
    inv_sq = shifted**-2
    series = (
        1 / 12 - inv_sq * (1 / 360 - inv_sq * (1 / 1260 - inv_sq / 1680))
    ) / shifted
    correction = np.log(math.prod(values + i for i in range(10)))
    return (
        (shifted - 0.5) * np.log(shifted)
        - shifted
        + math.log(2 * math.pi) / 2
        + series
        - correction
    )
