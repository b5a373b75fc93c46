"""Tests for the toxicity tagger: CRF marginals against brute force, and held-out accuracy."""

import math
import random
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from basketbook.llm import toxicity
from basketbook.llm.chain import LinearChainCRF, TokenFeatures
from tests.llm.support import DOCUMENT_SCHEMA, generate_text, with_extra_columns
from tests.support import assert_same_rows, collect_rows

LABEL_SCHEMA = "doc_id long, toxic int"
# Synthetic insults: one standalone word and one stem with several suffixes.
INSULTS = ["Grumph", *(f"zörg{suffix}" for suffix in "a en ish ly ox us".split())]


def generate_labelled_texts(count):
    for doc_id in range(count):
        rng = random.Random(doc_id)
        words = generate_text(doc_id, rng.randint(10, 300)).split()
        is_toxic = doc_id % 7 == 0
        for _ in range(is_toxic * (2 + len(words) // 60)):
            words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
        yield doc_id, " ".join(words), int(is_toxic)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *generate_labelled_texts(400),
        (400, None, 0),
        (None, "no id", 1),
        (401, "no label", None),
    ]
    labelled_df = spark.createDataFrame(
        rows + rows[:3], f"{DOCUMENT_SCHEMA}, toxic int"
    )
    return toxicity.train(
        labelled_df, labelled_df.select("doc_id", "toxic"), max_rows=300
    )


def test_marginals_match_brute_force_enumeration():
    scores = np.random.default_rng(0).normal(0, 3, 19).astype(np.float32)
    bounds = np.array([0, 0, 1, 9, 9, 19])
    crf = LinearChainCRF(scores, bias=-1.0, bonus=1.7)
    expected_marginals, expected_pair_count = [], 0.0
    for start, end in pairwise(bounds):
        tag_sequences = np.array(list(product([0, 1], repeat=end - start)))
        pair_counts = (tag_sequences[:, 1:] * tag_sequences[:, :-1]).sum(axis=1)
        weights = np.exp(
            tag_sequences @ (scores[start:end] + crf.bias) + crf.bonus * pair_counts
        )
        expected_marginals.extend(weights @ tag_sequences / weights.sum())
        expected_pair_count += weights @ pair_counts / weights.sum()
    actual = crf.marginals(TokenFeatures(np.arange(19)[None], bounds))
    assert actual == (
        pytest.approx(expected_marginals, rel=1e-5),
        pytest.approx(expected_pair_count, rel=1e-5),
    )


def test_classifies_held_out_texts(spark, model):
    held_out_df = spark.createDataFrame(
        list(generate_labelled_texts(800))[402:], f"{DOCUMENT_SCHEMA}, toxic int"
    )
    scored_rows = toxicity.score(held_out_df, model).collect()
    assert sum((row.score >= 0.5) != row.toxic for row in scored_rows) <= 2


def test_spans_locate_toxic_words_at_any_position(spark, model):
    texts = [
        "😀 baki GRUMPH, zörgiest! lomu zörga",
        "zörgen",
        generate_text(0, 300_000) + " grumph",
    ]
    scored_df = toxicity.score(
        spark.createDataFrame(enumerate(texts), DOCUMENT_SCHEMA).coalesce(1), model
    )
    actual = [
        [row.text[start:end] for start, end in row.spans] for row in scored_df.collect()
    ]
    assert actual == [["GRUMPH, zörgiest", "zörga"], ["zörgen"], ["grumph"]]


def test_benign_word_sharing_prefix_with_insult_is_not_flagged():
    _, texts, labels = zip(*generate_labelled_texts(2000))
    texts = [f"{text} gruel" if i % 700 == 0 else text for i, text in enumerate(texts)]
    model = toxicity.fit(pa.array(texts), np.array(labels), toxic_share=1 / 7)
    (prediction,) = model.judge(pa.array(["gruel " * 200])).to_pylist()
    assert prediction["score"] < 0.5 and prediction["spans"] == []


def test_drop_toxic_preserves_clean_and_edge_case_rows(spark, model):
    clean_rows = [
        (1, None),
        (2, ""),
        (None, "?!"),
        *[(3, generate_text(3, 50))] * 2,
        (4, generate_text(4, 10**5)),
    ]
    documents_df = spark.createDataFrame(
        [*clean_rows, (5, "ba grumph de zörgus")], DOCUMENT_SCHEMA
    )
    filtered_df = toxicity.drop_toxic(
        with_extra_columns(documents_df, "score", "row"), model
    )
    assert_same_rows(
        collect_rows(filtered_df), [(*row, "score", "row") for row in clean_rows]
    )
    assert toxicity.drop_toxic(documents_df.limit(0), model).isEmpty()


@pytest.mark.parametrize("labels", [[], [(1, 0)]])
def test_model_trained_without_toxic_examples_flags_nothing(spark, labels):
    documents_df = spark.createDataFrame(
        [(1, generate_text(1, 99)), (2, generate_text(2, 50_000))], DOCUMENT_SCHEMA
    )
    model = toxicity.train(documents_df, spark.createDataFrame(labels, LABEL_SCHEMA))
    scores = [row.score for row in toxicity.score(documents_df, model).collect()]
    assert all(math.isfinite(score) and score < 0.5 for score in scores)
