"""Test prefix hashes against direct string comparison, and test next-document pairing."""

import random
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest

from basketbook.llm.fingerprints import (
    PrefixHashes,
    common_extension,
    compare,
    fingerprint,
)
from basketbook.llm.ranges import with_next_text
from tests.llm.support import DOCUMENT_SCHEMA, generate_text, with_extra_columns
from tests.support import assert_same_rows, collect_rows


def test_span_hashes_match_iff_spans_are_equal():
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("a\0😀", [20, 1, 1], k=size)) for size in (0, 4095, 1, 9000)
    ]
    hashes = PrefixHashes(pa.array(texts))
    seen = set()
    for _ in range(1000):
        starts = np.array([rng.randint(0, len(text)) for text in texts])
        spans = [
            text[start : start + rng.randint(0, 12)]
            for text, start in zip(texts, starts)
        ]
        seen.update(
            zip(spans, hashes.span(starts, np.array([*map(len, spans)])).tolist())
        )
    assert len(seen) == len(dict(seen)) == len({span_hash for _, span_hash in seen})


def test_compare_finds_common_prefix_and_suffix(spark):
    long_text = generate_text(0, 200_000)
    # The Thue-Morse sequence and its complement collide under polynomial hashes modulo 2**64.
    thue_morse = [
        "".join(alphabet[n.bit_count() % 2] for n in range(4096))
        for alphabet in ("ab", "ba")
    ]
    pairs = [
        (None, ""),
        ("", "a"),
        ("aaa", "aaaa"),
        ("é😀x😀", "é😀y😀"),
        (long_text, long_text),
        (*thue_morse,),
    ]
    pairs += [
        (long_text, long_text[:pos] + "!" + long_text[pos:])
        for pos in (0, 4095, 4096, 1_000_000)
    ]
    df = spark.createDataFrame(pairs, "one string, two string")
    actual = df.select(compare("one", "two"), fingerprint("one")).collect()
    for (left, right), (result, left_hash) in zip(pairs, actual, strict=True):
        left = left or ""
        prefix_len = len(commonprefix([left, right]))
        suffix_len = len(
            commonprefix([left[prefix_len:][::-1], right[prefix_len:][::-1]])
        )
        similarity = (prefix_len + suffix_len) / len(right) if right else 1.0
        assert result[2:] == (prefix_len, suffix_len, similarity)
        assert result.fingerprint == left_hash and (
            left_hash == result.other_fingerprint
        ) == (left == right)
    assert df.limit(0).select(compare("one", "two")).collect() == []


def test_common_extension_at_arbitrary_offsets(spark):
    cases = [
        ("😀abcabcx", 1, "zabcabcy", 1, 6),
        ("abcabc", 3, "abcabc", 0, 3),
        ("abc", 3, "abc", 0, 0),
        ("abc", 99, "abc", -1, 0),
        ("abc", None, None, 0, 0),
    ]
    df = spark.createDataFrame(
        cases, "one string, i int, two string, j int, length long"
    )
    assert df.filter(common_extension("one", "i", "two", "j") != df.length).isEmpty()


@pytest.mark.parametrize("count", [0, 1, 300])
def test_next_text_crosses_ranges_and_wraps_around(spark, count):
    doc_ids = [-(2**63), *range(-100, 197), 2**63 - 1, None][:count]
    rows = [
        (doc_id, None if doc_id == 5 else generate_text(doc_id, 20))
        for doc_id in doc_ids
    ]
    docs = with_extra_columns(
        spark.createDataFrame(rows[::-1], DOCUMENT_SCHEMA), "order", "part"
    )
    next_rows = rows[1:] + rows[:1]
    expected = [
        (*row, "order", "part", next_row[1]) for row, next_row in zip(rows, next_rows)
    ]
    assert_same_rows(collect_rows(with_next_text(docs, range_bytes=5000)), expected)


def test_next_text_orders_duplicate_rows_consecutively(spark):
    docs = spark.createDataFrame([(1, "a"), (2, "b"), (1, "a")], DOCUMENT_SCHEMA)
    paired_df = with_next_text(docs, range_bytes=10)
    assert sorted(collect_rows(paired_df)) == [
        (1, "a", "a"),
        (1, "a", "b"),
        (2, "b", "a"),
    ]
