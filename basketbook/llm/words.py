"""Vectorized word tokenization and hashing of Arrow text batches within a task."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

CHUNK_BYTES = 1 << 19
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20


def _build_byte_table(pattern: bytes) -> bytes:
    return bytes(bool(re.fullmatch(pattern, bytes([value]))) for value in range(256))


# Lookup tables that flag word bytes. Non-ASCII characters always count as word characters.
NOT_SPACE = _build_byte_table(rb"[^\x20\x09-\x0D]")
LETTERS_AND_DIGITS = _build_byte_table(rb"[0-9A-Za-z\x80-\xFF]")

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# The constants of the SplitMix64 generator.
_STEP, _FIRST_FACTOR, _SECOND_FACTOR = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def hash_uint64(values: np.ndarray, salt: np.ndarray | int = 0) -> np.ndarray:
    """Hash unsigned 64-bit integers. The hash is collision-free for a fixed `salt`."""
    mixed = values + np.atleast_1d(salt).astype(np.uint64, copy=False) * _STEP
    mixed ^= mixed >> 30
    mixed *= _FIRST_FACTOR
    mixed ^= mixed >> 27
    mixed *= _SECOND_FACTOR
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges given by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of `values`. Empty segments sum to 0."""
    sums = np.zeros(len(offsets) - 1, values.dtype)
    is_nonempty = np.diff(offsets) > 0
    sums[is_nonempty] = np.add.reduceat(values, offsets[:-1][is_nonempty])
    return sums


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per segment of `values`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from the given fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text."""
    return texts.cast(pa.large_binary()).to_pylist()


def sliding_uint64_view(data: bytes) -> np.ndarray:
    """Return a view that reads the eight bytes at each offset as a little-endian uint64."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def iter_chunks(
    *columns: pa.Array, limit: int = CHUNK_BYTES
) -> Iterator[tuple[pa.Array, ...]]:
    """Yield chunks of whole rows with about `limit` bytes of text, to keep working arrays small.

    Nulls are replaced with empty strings.
    """
    columns = [texts.fill_null("") if texts.null_count else texts for texts in columns]
    row_sizes = sum(
        pc.binary_length(texts).to_numpy().astype(np.int64) for texts in columns
    )
    split_points = np.flatnonzero(np.diff(np.cumsum(row_sizes) // limit)) + 1
    for start, end in pairwise([0, *split_points, len(row_sizes)]):
        yield tuple(texts[start:end] for texts in columns)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python, unless the session already configures it.

    With Spark's default of 64 MiB, every task holds several times that outside the JVM heap.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies `func` to chunks of its text columns (see `iter_chunks`)."""

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(*chunk) for chunk in iter_chunks(*columns)])

    limit_arrow_batch_size(SparkSession.active())
    # The UDF is deterministic. The flag stops Spark from duplicating the call in later filters.
    return F.arrow_udf(apply_in_chunks, return_type).asNondeterministic()


class TokenizedTexts:
    """A batch of texts split into words, with ASCII letters lowercased.

    Text `i` has the words from `bounds[i]` up to `bounds[i + 1]`.
    """

    def __init__(self, texts: pa.Array, byte_table: bytes) -> None:
        encoded = to_utf8_bytes(texts)
        self._data = b" ".join([b"", *encoded, b" " * 8]).lower()
        self._origins = lengths_to_offsets([len(text) + 1 for text in encoded]) + 1
        is_word_byte = np.frombuffer(self._data.translate(byte_table), np.bool_)
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self._starts = boundaries[::2].copy()
        self._lengths = boundaries[1::2] - boundaries[::2]
        self.bounds = np.searchsorted(self._starts, self._origins)

    def __len__(self) -> int:
        return len(self._starts)

    def heads(self) -> np.ndarray:
        """Return the first eight bytes of each word as a little-endian uint64."""
        return self._read(self._starts, self._lengths)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word."""
        hashes = hash_uint64(self.heads(), self._lengths)
        long_words = np.flatnonzero(self._lengths > 8)
        num_blocks = (self._lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, num_blocks)
        offsets = 8 * expand_ranges(np.ones_like(num_blocks), num_blocks)
        blocks = self._read(
            self._starts[word_indices] + offsets, self._lengths[word_indices] - offsets
        )
        hashes[long_words] += segment_sums(
            hash_uint64(blocks, -offsets), lengths_to_offsets(num_blocks)
        )
        return hashes

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each given word."""
        return np.searchsorted(self.bounds, word_indices, "right") - 1

    def offsets(
        self, first: np.ndarray, last: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of word spans within their texts, in code points."""
        continuation_bytes = np.flatnonzero(
            (np.frombuffer(self._data, np.uint8) & 0xC0) == 0x80
        )
        byte_offsets = np.stack(
            [
                self._origins[self.text_of(first)],
                self._starts[first],
                self._starts[last] + self._lengths[last],
            ]
        )
        text_start, start, end = byte_offsets - np.searchsorted(
            continuation_bytes, byte_offsets
        )
        return start - text_start, end - text_start

    def _read(self, positions: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return (
            sliding_uint64_view(self._data)[positions]
            & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )
