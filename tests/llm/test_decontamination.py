"""Test benchmark decontamination against a brute-force n-gram search."""

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from basketbook.llm.decontamination import LeakThresholds, find_leaks, remove_leaks
from basketbook.llm.suffix_automaton import SuffixAutomaton
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    ascii_lower,
    generate_text,
    with_extra_columns,
)
from tests.support import assert_same_rows, collect_rows

ITEM_SCHEMA = "item_id long, text string"
SYMBOLS = st.lists(st.integers(0, 2), max_size=14)


def tokenize(text):
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))


def get_ngrams(words, n):
    return [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]


def brute_force(text, items, limits):
    words = tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        window_size = limits.window(len(tokenize(item_text)))
        item_ngrams = set(get_ngrams(tokenize(item_text), window_size))
        for start, ngram in enumerate(get_ngrams(words, window_size)):
            if ngram in item_ngrams:
                matched_positions.update(range(start, start + window_size))
                matched_ids.add(item_id)
    return len(words), len(matched_positions), sorted(map(str, matched_ids - {None}))


@settings(deadline=None, max_examples=300)
@given(st.lists(st.tuples(SYMBOLS, st.integers(1, 4)), max_size=4), SYMBOLS)
def test_automaton_tracks_longest_matches_and_their_items(items, text):
    automaton = SuffixAutomaton(
        [item for item, _ in items], [window_size for _, window_size in items]
    )
    for end, (state, match_length) in enumerate(automaton.stream(text), start=1):
        suffixes = {n: tuple(text[end - n : end]) for n in range(1, end + 1)}
        lengths = [
            n
            for n, suffix in suffixes.items()
            for item, _ in items
            if suffix in get_ngrams(item, n)
        ]
        assert match_length == max(lengths, default=0)
        windows = automaton.windows_at(state, match_length)
        assert {
            (item, n)
            for window_id, n in windows
            for item in automaton.items_with(window_id)
        } == {
            (i, n)
            for i, (item, n) in enumerate(items)
            if suffixes.get(n) in get_ngrams(item, n)
        }


@pytest.mark.parametrize(
    ("limits", "automaton_bytes"),
    [(LeakThresholds(), 1 << 20), (LeakThresholds(6, 0.5), 90)],
)
def test_leaks_match_brute_force(spark, limits, automaton_bytes):
    rng = random.Random(0)

    def make_text(num_words):
        return "".join(
            rng.choice(["a ", "A,", "é\n", "É-", "7_"]) for _ in range(num_words)
        )

    items = [
        (item_id, make_text(rng.choice([4, 5, 9, 10, 11, 40]))) for item_id in range(14)
    ]
    items += [
        (20, None),
        (21, "?!"),
        (None, "no id"),
        (22, "lone"),
        items[0],
        (100, items[1][1]),
    ]
    texts = [
        make_text(30) + rng.choice(items[:14])[1][rng.randint(0, 4) :]
        for _ in range(60)
    ]
    texts += [
        None,
        "",
        "no ID here",
        "lone",
        "alone",
        "a " * 5000,
        make_text(40_000),
        texts[0],
    ]
    docs = spark.createDataFrame(enumerate(texts), DOCUMENT_SCHEMA)
    benchmark_df = spark.createDataFrame(items, ITEM_SCHEMA)
    leaks_df = find_leaks(
        docs, benchmark_df, limits, automaton_bytes, automata_per_scan=2
    )
    assert_same_rows(
        collect_rows(leaks_df.select("doc_id", "n_words", "n_hit", "item_ids")),
        [
            (doc_id, *brute_force(text, items, limits))
            for doc_id, text in enumerate(texts)
        ],
    )


def test_removes_leaks_and_preserves_clean_text(spark):
    item_text = generate_text(1, 14)
    clean_text = "😀 " + generate_text(2, 40)
    item_prefix = " ".join(item_text.split()[:5])
    item_middle = " ".join(item_text.split()[5:10])
    clean_rows = [
        (None, clean_text),
        (2, None),
        (2, ""),
        (2, ""),
        (3, " ".join(item_text.split()[:9])),
    ]
    rows = [
        *clean_rows,
        (4, item_text),
        (
            5,
            f"{clean_text} {item_prefix} «x» {item_text.title().lower()}! {item_middle}",
        ),
    ]
    docs = with_extra_columns(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA), "spans", "row", "own"
    )
    benchmark_df = spark.createDataFrame([(1, item_text)], ITEM_SCHEMA)
    cleaned_df = remove_leaks(docs, benchmark_df)
    expected = [*clean_rows, (5, f"{clean_text} {item_prefix} «x» […]! {item_middle}")]
    assert_same_rows(
        collect_rows(cleaned_df), [(*row, "spans", "row", "own") for row in expected]
    )
    assert (
        find_leaks(docs, benchmark_df).filter("doc_id = 5").first().longest_match == 14
    )


def test_empty_tables_have_no_leaks(spark):
    docs = spark.createDataFrame([(1, "some words")], DOCUMENT_SCHEMA)
    benchmark_df = spark.createDataFrame([(1, "some words")], ITEM_SCHEMA)
    assert remove_leaks(docs.limit(0), benchmark_df).isEmpty()
    assert collect_rows(remove_leaks(docs, benchmark_df.limit(0))) == [
        (1, "some words")
    ]
