"""Detect and remove benchmark contamination in training documents.

Benchmark items are indexed in a generalised suffix automaton, which tracks the longest match as
each document's words are streamed through it. Words are runs of ASCII letters, digits and
non-ASCII characters, with A-Z lowercased, and are compared by their 64-bit hashes.
"""

from __future__ import annotations

import math
import pickle
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketbook.functions.chance import hash_bucket
from basketbook.functions.columns import unique_column_name
from basketbook.llm.expressions import merge_spans, replace_spans, text_digest
from basketbook.llm.suffix_automaton import SuffixAutomaton
from basketbook.llm.words import (
    LETTERS_AND_DIGITS,
    TokenizedTexts,
    to_list_array,
    to_struct_array,
    make_text_udf,
)
from basketbook.operators.joins import lookup_group
from basketbook.sources.workspace import materialize

# The marker is tokenized as a word, so the words on either side cannot form a new match.
ELISION_MARKER = "[…]"

_LEAKS_SCHEMA = (
    "n_words long, longest_match long, item_ids array<string>,"
    "spans array<struct<start: long, end: long, first_word: long, last_word: long>>"
)


@dataclass(frozen=True)
class LeakThresholds:
    """A match is a leak once it reaches `length` words or a `coverage` fraction of its item."""

    length: int = 10
    coverage: float = 1.0

    def __post_init__(self) -> None:
        if self.length < 1 or not 0 < self.coverage <= 1:
            raise ValueError(
                "length must be positive, and coverage above 0 and at most 1"
            )

    def window(self, item_length: int) -> int:
        """Return the minimum number of consecutive words of an item that count as a leak."""
        return max(
            1, min(self.length, math.ceil(round(self.coverage * item_length, 9)))
        )


def find_leaks(
    documents: DataFrame,
    items: DataFrame,
    limits: LeakThresholds = LeakThresholds(),
    automaton_bytes: int = 2 << 20,
    automata_per_scan: int = 8,
) -> DataFrame:
    """Annotate each row with the overlap between its `text` and the `items` (`item_id`, `text`).

    The new columns are `n_words`, `n_hit` (words inside leaks), `longest_match` (words in the
    longest leak from one item), the sorted `item_ids` as strings, and the leaks' `spans`.
    A null or empty text has no words. Items without words match nothing, items with a null ID
    are matched but not listed, and duplicate rows in either table do not affect the matches.

    Each automaton indexes about `automaton_bytes` of item text, and each task loads at most
    `automata_per_scan` automata, which bounds the broadcast size. A single scan needs no shuffle.
    Additional automata require extra scans of the documents, whose hits are joined back.
    """
    scan_results = [
        scanner("text") for scanner in _build_scanners(items, limits, automaton_bytes)
    ]
    first_scan, *extra_scans = (
        F.array(*scan_results[start : start + automata_per_scan])
        for start in range(0, len(scan_results), automata_per_scan)
    )
    first_scan_col, extra_scans_col, digest_col = (
        unique_column_name(documents, name) for name in ("own", "more", "digest")
    )
    scanned = documents.withColumn(first_scan_col, first_scan)
    shard_results = F.col(first_scan_col)
    if extra_scans:
        hits = reduce(
            DataFrame.union,
            (
                _find_contaminated_texts(documents, leaks, digest_col)
                for leaks in extra_scans
            ),
        )
        hits_by_digest = hits.groupBy(digest_col).agg(
            F.flatten(F.collect_list("leaks")).alias(extra_scans_col)
        )
        scanned = lookup_group(
            scanned.withColumn(digest_col, text_digest("text")),
            hits_by_digest,
            [digest_col],
        )
        shard_results = F.coalesce(
            F.concat(shard_results, extra_scans_col), shard_results
        )
    spans = merge_spans(F.flatten(shard_results["spans"]), closing=["last_word"])

    def add_word_count(total: Column, span: Column) -> Column:
        return total + span["last_word"] - span["first_word"] + 1

    return scanned.withColumns(
        {
            "n_words": shard_results[0]["n_words"],
            "n_hit": F.aggregate(spans, F.lit(0).cast("long"), add_word_count),
            "longest_match": F.array_max(shard_results["longest_match"]),
            "item_ids": F.sort_array(
                F.array_distinct(F.flatten(shard_results["item_ids"]))
            ),
            "spans": spans,
        }
    ).drop(first_scan_col, extra_scans_col, digest_col)


def remove_leaks(
    documents: DataFrame,
    items: DataFrame,
    limits: LeakThresholds = LeakThresholds(),
    max_leaked_share: float = 0.5,
) -> DataFrame:
    """Replace every leak in `text` with `ELISION_MARKER`, keeping the same columns.

    A row is dropped if more than `max_leaked_share` of its words are leaked. Rows without leaks,
    including those with null text, are unchanged.
    """
    scanned = find_leaks(
        documents.select(F.struct("*").alias("row"), "text"), items, limits
    )
    cleaned_text = replace_spans(
        F.col("text"), F.col("spans"), lambda _: F.lit(ELISION_MARKER)
    )
    return (
        scanned.where(F.col("n_hit") <= max_leaked_share * F.col("n_words"))
        .select(F.col("row").withField("text", cleaned_text).alias("row"))
        .select("row.*")
    )


def _find_contaminated_texts(
    documents: DataFrame, leaks: Column, digest_col: str
) -> DataFrame:
    scanned = documents.select(
        text_digest("text").alias(digest_col), leaks.alias("leaks")
    )
    return materialize(
        scanned.where(F.size(F.flatten("leaks.spans")) > 0).dropDuplicates([digest_col])
    )


def _build_scanners(
    items: DataFrame, limits: LeakThresholds, shard_bytes: int
) -> list[Callable]:
    """Return one scanner UDF per shard of the items, building the automata on the executors."""
    items = items.select(F.col("item_id").cast("string"), "text").where(
        F.length("text") > 0
    )
    num_shards = math.ceil(
        (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / shard_bytes
    )
    broadcast = items.sparkSession.sparkContext.broadcast
    if not num_shards:
        empty_index = _ItemIndex([], pa.array([], pa.string()), limits)
        return [_make_scanner_udf(broadcast(cloudpickle.dumps(empty_index)))]

    def build_index(shard: pa.Table) -> pa.Table:
        index = _ItemIndex(
            shard["item_id"].to_pylist(), shard["text"].combine_chunks(), limits
        )
        return pa.table({"automaton": [cloudpickle.dumps(index)]})

    sharded = items.distinct().withColumn(
        "shard", hash_bucket(F.struct("item_id", "text"), num_shards)
    )
    automata = (
        sharded.groupBy("shard")
        .applyInArrow(build_index, "automaton binary")
        .repartition(num_shards)
    )
    return [
        _make_scanner_udf(broadcast(bytes(row.automaton)))
        for row in automata.toLocalIterator()
    ]


def _make_scanner_udf(pickled_index: Broadcast) -> Callable[..., Column]:
    index_cache = []

    def scan(texts: pa.Array) -> pa.Array:
        if not index_cache:
            index_cache.append(pickle.loads(pickled_index.value))
        return index_cache[0].scan(texts)

    return make_text_udf(scan, _LEAKS_SCHEMA)


class _ItemIndex:
    """A suffix automaton over a shard of items, with the vocabulary used to encode its input."""

    def __init__(
        self, ids: list[str | None], texts: pa.Array, limits: LeakThresholds
    ) -> None:
        tokens = TokenizedTexts(texts, LETTERS_AND_DIGITS)
        vocabulary, token_ids = np.unique(tokens.hashes(), return_inverse=True)
        item_lengths = np.diff(tokens.bounds)
        window_sizes = np.array(
            [limits.window(length) for length in item_lengths.tolist()], np.int64
        )
        self._ids = ids
        self._vocabulary = pd.Index(vocabulary)
        self._pairs = pd.Index(np.unique(token_ids[:-1] << 32 | token_ids[1:]))
        # The last entry is a sentinel for out-of-vocabulary words, which occur in no window.
        self._shortest_window = np.full(len(vocabulary) + 1, np.iinfo(np.int64).max)
        np.minimum.at(
            self._shortest_window, token_ids, np.repeat(window_sizes, item_lengths)
        )
        sequences = [item.tolist() for item in np.split(token_ids, tokens.bounds[1:-1])]
        self._automaton = SuffixAutomaton(sequences, window_sizes.tolist())

    def scan(self, texts: pa.Array) -> pa.Array:
        tokens = TokenizedTexts(texts, LETTERS_AND_DIGITS)
        longest_match = np.zeros(len(texts), np.int64)
        windows_by_text = defaultdict(set)
        spans = []
        for text_idx, start, run in self._runs(tokens):
            for last_word, (state, match_length) in enumerate(
                self._automaton.stream(run), start
            ):
                for window, window_size in self._automaton.windows_at(
                    state, match_length
                ):
                    first_word = last_word - window_size + 1
                    while spans and spans[-1][1] >= first_word:
                        first_word = min(first_word, spans.pop()[0])
                    spans.append((first_word, last_word))
                    windows_by_text[text_idx].add(window)
                    longest_match[text_idx] = max(longest_match[text_idx], match_length)
        item_ids = [
            self._ids_with(windows_by_text.get(text_idx, ()))
            for text_idx in range(len(texts))
        ]
        return to_struct_array(
            n_words=np.diff(tokens.bounds),
            longest_match=longest_match,
            item_ids=pa.array(item_ids, pa.list_(pa.string())),
            spans=_build_span_lists(
                tokens, *np.array(spans, np.int64).reshape(-1, 2).T
            ),
        )

    def _ids_with(self, windows: set[int]) -> list[str]:
        item_ids = {
            self._ids[item]
            for window in windows
            for item in self._automaton.items_with(window)
        }
        return sorted(item_ids - {None})

    def _runs(self, tokens: TokenizedTexts) -> Iterator[tuple[int, int, list[int]]]:
        """Yield the text index, start offset and token IDs of each run that could fit a window.

        No match can span a bigram that occurs in no item, so runs are split there and the
        automaton can restart.
        """
        token_ids = self._vocabulary.get_indexer(tokens.hashes())
        is_boundary = np.ones(len(token_ids) + 1, np.bool_)
        bigram_starts = np.flatnonzero((token_ids[:-1] >= 0) & (token_ids[1:] >= 0))
        is_boundary[bigram_starts + 1] = (
            self._pairs.get_indexer(
                token_ids[bigram_starts] << 32 | token_ids[bigram_starts + 1]
            )
            < 0
        )
        is_boundary[tokens.bounds] = True
        boundaries = np.flatnonzero(is_boundary)
        fits_window = np.minimum.reduceat(
            self._shortest_window[token_ids], boundaries[:-1]
        ) <= np.diff(boundaries)
        starts = boundaries[:-1][fits_window]
        ends = boundaries[1:][fits_window]
        for text_idx, start, end in zip(
            tokens.text_of(starts).tolist(), starts.tolist(), ends.tolist()
        ):
            yield text_idx, start, token_ids[start:end].tolist()


def _build_span_lists(
    tokens: TokenizedTexts, first_word: np.ndarray, last_word: np.ndarray
) -> pa.Array:
    start, end = tokens.offsets(first_word, last_word)
    text_start = tokens.bounds[tokens.text_of(first_word)]
    spans = to_struct_array(
        start=start,
        end=end,
        first_word=first_word - text_start,
        last_word=last_word - text_start,
    )
    return to_list_array(spans, np.searchsorted(first_word, tokens.bounds))
