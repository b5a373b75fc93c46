"""Test PII detection against reference regexes, plus the matches added by weak supervision.

All names, addresses, numbers and keys in this file are synthetic test data.
"""

import random
import re

import numpy as np
import pytest

from basketbook.llm import personal_data, weak_supervision
from tests.llm.support import DOCUMENT_SCHEMA, generate_text, with_extra_columns
from tests.support import assert_same_rows, collect_rows


def extract_digits(found):
    return [int(char) for char in found if char.isdigit()]


def is_card(found):
    luhn_digits = (
        sum(divmod(d * (1 + i % 2), 10))
        for i, d in enumerate(reversed(extract_digits(found)))
    )
    return 12 <= len(extract_digits(found)) <= 19 and sum(luhn_digits) % 10 == 0


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda found: max(map(int, found.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda found: 9 <= len(extract_digits(found)) <= 15,
    ),
}

MASKING_CASES = {
    "😀 write to ann@example.org or +1 (555) 010-2030.": "😀 write to [EMAIL] or [PHONE].",
    "try ann.lee [at] example [dot] org instead": "try [SPELLED_EMAIL] instead",
    "Call (030) 555-0199 today": "Call [LOCAL_PHONE] today",
    "SSN: 219-09-9999": "SSN: [NATIONAL_ID]",
    "pay to DE89 3704 0044 0532 0130 00 now": "pay to [IBAN] now",
    'token = "0123456789abcdef0123456789abcdef"': 'token = "[CREDENTIAL]"',
    "we met Maria Schneider and Dr. Peter Quill": "we met [NAME] and Dr. [NAME]",
    "lives at 12 Maple Street": "lives at [ADDRESS]",
    "a4111111111111111@example.org": "[EMAIL]",
}
NON_PII_TEXTS = [
    None,
    "",
    "the red dot is sold at example.org",
    "commit 0123456789abcdef0123456789abcdef01234567",
    "order 1234 5678 9012 3456 and part 000-12-3456",
    "Licensed under the Apache License, Version 2.0. See the General Public License in New York.",
    "from 1999-2004, on 2022-08-26, release 1.2.300.4",
]


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        *MASKING_CASES,
        *NON_PII_TEXTS,
        *(generate_text(seed, 50).capitalize() for seed in range(20)),
    ] * 30
    return personal_data.train(spark.createDataFrame(enumerate(texts), DOCUMENT_SCHEMA))


def test_spans_flagged_certain_match_reference_patterns(spark, model):
    rng = random.Random(0)
    fragments = "a @ b.c . + - _ 1 0 255. 256. 0001. 1.2.3.4 4111111111111111 +49 (30) é😀".split()
    texts = ["".join(rng.choices([*fragments, " "], k=60)) for _ in range(400)]
    texts += ["a@b.c_d@e.f+g@h.i", "1.2.3.4.5.6.7.8", "9" * 30 + ".1.1.1", "0" * 12]
    texts.append("a@b.c " * 20_000)
    actual = personal_data.find_pii(
        spark.createDataFrame(enumerate(texts), DOCUMENT_SCHEMA), model
    ).collect()
    for row in actual:
        expected = [
            (*match.span(), kind)
            for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
            for match in re.finditer(pattern, row.text)
            if is_valid(match[0])
        ]
        assert [s[:3] for s in row.spans if s.certain] == sorted(
            expected, key=lambda s: s[0]
        )
    assert {span.kind for row in actual for span in row.spans if span.certain} == {
        *REFERENCE_PATTERNS
    }


def test_masks_pii_on_labeler_agreement_and_preserves_other_text(spark, model):
    pathological_texts = [
        fragment * 200_000 + " @" for fragment in ("a", "1 ", "A", "a.", "+1")
    ]
    cases = [
        *MASKING_CASES.items(),
        *((text, text) for text in NON_PII_TEXTS * 2 + pathological_texts),
    ]
    docs = spark.createDataFrame([(None, text) for text, _ in cases], DOCUMENT_SCHEMA)
    masked_df = personal_data.mask_pii(
        with_extra_columns(docs, "spans", "candidate"), model
    )
    assert_same_rows(
        collect_rows(masked_df),
        [(None, text, "spans", "candidate") for _, text in cases],
    )


def test_model_trained_on_empty_corpus_requires_two_votes(spark):
    model = personal_data.train(spark.createDataFrame([], DOCUMENT_SCHEMA))
    docs = spark.createDataFrame(
        [(1, "ask Maria Schneider or Maria Quill")], DOCUMENT_SCHEMA
    )
    assert (
        personal_data.mask_pii(docs, model).first().text == "ask [NAME] or Maria Quill"
    )


def test_label_model_recovers_prior_and_vote_probabilities_without_labels():
    rng = np.random.default_rng(0)
    vote_probs = np.array(
        [
            [[0.60, 0.38, 0.02], [0.01, 0.09, 0.90]],
            [[0.10, 0.80, 0.10], [0.02, 0.28, 0.70]],
            [[0.20, 0.50, 0.30], [0.05, 0.35, 0.60]],
        ]
    )
    true_labels = (rng.random(100_000) < 0.15).astype(int)
    votes = (
        (
            rng.random((3, len(true_labels), 1))
            > vote_probs[:, true_labels].cumsum(axis=2)
        )
        .sum(axis=2)
        .T
    )
    label_model = weak_supervision.fit_label_model(
        *np.unique(votes, axis=0, return_counts=True)
    )
    assert label_model == (
        pytest.approx(0.15, abs=0.01),
        pytest.approx(vote_probs, abs=0.02),
    )


def test_classifier_generalizes_soft_labels_to_unseen_feature_combinations():
    features = np.array([[0, 2], [1, 2], [0, 3]])
    labels = np.array([0.2, 0.5, 0.5])
    weights = weak_supervision.fit_classifier(
        features, labels, np.full(3, 1000.0), np.zeros(4)
    )
    assert weights[[1, 3]].sum() == pytest.approx(np.log(0.8 / 0.2), abs=0.01)


@pytest.mark.parametrize("count", [0, 1, 8, 15, 30, 1_000, 10**9])
def test_label_model_requires_two_positive_votes_for_identical_candidates(count):
    for votes, expected in (([[2, 2, 1]], True), ([[2, 1, 1]], False)):
        model = weak_supervision.fit_label_model(np.array(votes), np.array([count]))
        assert (model.posteriors(np.array(votes)) >= 0.5) == expected
