"""Tests for tokenization, token hashing, array expressions and the Bloom filter."""

import re
from itertools import accumulate

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from basketbook.llm.bloom import apply_bloom_filter
from basketbook.llm.expressions import merge_spans, replace_spans, prefix_sums
from basketbook.llm.words import NOT_SPACE, TokenizedTexts, iter_chunks
from tests.llm.support import split_on_whitespace


@settings(deadline=None)
@given(st.lists(st.text("aAbÉé\0😀 \n\xa0", max_size=40), max_size=6))
def test_tokenizer_returns_correct_offsets_and_one_hash_per_distinct_token(texts):
    tokens = TokenizedTexts(pa.array(texts, pa.string()), NOT_SPACE)
    expected_tokens = [token for text in texts for token in split_on_whitespace(text)]
    hashes = tokens.hashes().tolist()
    assert np.diff(tokens.bounds).tolist() == [
        len(split_on_whitespace(text)) for text in texts
    ]
    assert (
        len(set(zip(expected_tokens, hashes)))
        == len(set(expected_tokens))
        == len(set(hashes))
    )
    expected_spans = [
        match.span() for text in texts for match in re.finditer("[^ \n]+", text)
    ]
    token_indices = np.arange(len(tokens))
    assert list(zip(*tokens.offsets(token_indices, token_indices))) == expected_spans


def test_chunks_contain_each_row_exactly_once():
    chunks = [
        chunk.to_pylist()
        for (chunk,) in iter_chunks(pa.array(["ab", None, "c" * 9, "d"]), limit=4)
    ]
    assert chunks == [["ab", ""], ["c" * 9], ["d"]]


def test_prefix_sums_handle_any_array_length(spark):
    arrays = [list(range(1, length + 1)) for length in (0, 1, 2, 7, 8, 9, 1000)]
    df = spark.createDataFrame([(array,) for array in arrays], "numbers array<int>")
    actual = [sums for (sums,) in df.select(prefix_sums(F.col("numbers"))).collect()]
    assert actual == [list(accumulate(array)) for array in arrays]


def test_overlapping_spans_are_merged_and_replaced(spark):
    text = "😀é\n" * 300
    spans = [(700, 900), (250, 260), (0, 3), (255, 520), (256, 257), (3, 4)]
    df = spark.createDataFrame(
        [(text, spans), (text, []), (None, [])],
        "text string, spans array<struct<start: long, end: long>>",
    )
    replaced_col = replace_spans(
        F.col("text"), merge_spans(F.col("spans")), lambda _: F.lit("#")
    )
    expected = ["##" + text[4:250] + "#" + text[520:700] + "#", text, None]
    assert [value for (value,) in df.select(replaced_col).collect()] == expected


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(20_000).select(F.nullif("id", F.lit(0)).alias("id"))
    keys_df = df.filter("id IS NULL OR id % 4 = 0")
    filtered_df = apply_bloom_filter(df, keys_df, "id")
    assert keys_df.exceptAll(filtered_df).isEmpty() and filtered_df.count() < 5_050
