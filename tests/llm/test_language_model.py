"""Test text scores against a reference context-tree weighting model that uses exact fractions."""

import math
from collections import Counter, defaultdict
from fractions import Fraction
from functools import cache

import pytest
from pyspark.sql import functions as F

from basketbook.llm.language_model import score_texts
from tests.llm.support import (
    LARGE_SCALE_SETTINGS,
    DOCUMENT_SCHEMA,
    ascii_lower,
    generate_text,
    split_on_whitespace,
    with_extra_columns,
)
from tests.support import settings


def get_bit_contexts(text, depth):
    """Yield (bit prefix, preceding bytes reversed, bit) for each bit of a text and its end marker."""
    data = b"\xff" * depth + ascii_lower(text).encode() + b"\xff"
    for pos in range(depth, len(data)):
        bits = f"{data[pos]:08b}"
        yield from (
            (bits[:n], data[pos - depth : pos][::-1], bits[n]) for n in range(8)
        )


@cache
def weighted(events):
    """Return the weighted probability of the (context, bit) pairs observed at one tree node."""
    estimate = Fraction(1)
    bit_counts = Counter()
    children = defaultdict(list)
    for context, bit in events:
        estimate *= Fraction(2 * bit_counts[bit] + 1, 2 * bit_counts.total() + 2)
        bit_counts[bit] += 1
        children[context[:1]].append((context[1:], bit))
    if b"" in children:
        return estimate
    return (
        estimate + math.prod(weighted(tuple(child)) for child in children.values())
    ) / 2


@pytest.mark.parametrize(("depth", "broadcast_keys"), [(2, 1000), (4, 6)])
def test_scores_match_reference_implementation(spark, depth, broadcast_keys):
    train_texts = ["the Cat sat", "the cat é\0", "the cat é\0", "", None]
    rows = [
        *enumerate(train_texts),
        (7, "THE mat 😀"),
        (7, " cat"),
        (None, "sat"),
        (9, None),
    ]
    docs = with_extra_columns(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA), "words", "row", "training"
    )
    with settings(spark, LARGE_SCALE_SETTINGS):
        actual = score_texts(docs, F.col("doc_id") < 5, depth, broadcast_keys).collect()

    trees = defaultdict(tuple)
    for text in train_texts:
        for bit_prefix, context, bit in get_bit_contexts(text, depth):
            trees[bit_prefix] += ((context, bit),)
    vocab_counts = Counter(
        token for text in train_texts for token in [*split_on_whitespace(text), None]
    )
    denominator = vocab_counts.total() + 0.1 * (len(vocab_counts) + 1)
    expected = []
    for _, text in rows:
        token_counts = [
            vocab_counts[token] for token in [*split_on_whitespace(text), None]
        ]
        ctw_prob = math.prod(
            weighted((*trees[bit_prefix], (context, bit))) / weighted(trees[bit_prefix])
            for bit_prefix, context, bit in get_bit_contexts(text, depth)
        )
        unigram_log_prob = sum(
            math.log10((count + 0.1) / denominator) for count in token_counts
        )
        expected.append(
            (
                len(token_counts),
                sum(map(bool, token_counts)),
                vocab_counts.total(),
                unigram_log_prob,
                math.log10(ctw_prob),
            )
        )
    assert sorted(row[2:7] for row in actual) == [
        pytest.approx(row) for row in sorted(expected)
    ]


def test_held_out_text_needs_fewer_bits_per_byte_than_reversed_text(spark):
    long_text = generate_text("held out", 100_000)
    texts = [
        long_text,
        long_text[::-1],
        *(generate_text(seed, 400) for seed in range(100)),
    ]
    scored_df = score_texts(
        spark.createDataFrame(enumerate(texts), DOCUMENT_SCHEMA), F.col("doc_id") > 1
    )
    held_out_row, reversed_row = (
        scored_df.filter("NOT training").orderBy("doc_id").collect()
    )
    assert held_out_row.bits_per_byte < 1.6 and reversed_row.bits_per_byte > 4


def test_untrained_model_scores_eight_bits_per_byte(spark):
    docs = spark.createDataFrame([(1, "any text")], DOCUMENT_SCHEMA)
    assert score_texts(docs, F.lit(False)).first().bits_per_byte == pytest.approx(8)
    assert score_texts(docs.limit(0), F.lit(True)).isEmpty()
