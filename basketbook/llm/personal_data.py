"""Detect and mask personal data (PII) with weak supervision, using only DataFrame functions.

Regex, gazetteer and context labelers vote on every candidate in the corpus. From their agreement,
expectation-maximisation estimates each labeler's reliability per PII kind. The resulting soft
labels train a span classifier that also uses the candidate's shape and preceding word.
The classifier is applied as a column expression, so detection and masking need no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketbook.llm.expressions import (
    bind,
    array_literal,
    merge_spans,
    coalesce_empty,
    replace_spans,
    prefix_sums,
)
from basketbook.llm.personal_data_kinds import KINDS, PersonalDataKind, vote
from basketbook.llm.weak_supervision import LabelModel, fit_classifier, fit_label_model
from basketbook.sources.workspace import materialize

_CONTEXT_CHARS = 32
# Cardinality of each feature: bias term, the three votes, shape and preceding word.
_FEATURE_CARDINALITIES = (1, 3, 3, 3, 128, 256)
_FEATURE_OFFSETS = np.cumsum([0, *_FEATURE_CARDINALITIES])
_CANDIDATES_SCHEMA = (
    "array<struct<start: long, rank: int, end: long, found: string, before: string>>"
)


@dataclass(frozen=True)
class PersonalDataModel:
    """The three labelers' `reliabilities` by kind, and the `weights` of the span classifier."""

    reliabilities: dict[str, LabelModel]
    weights: np.ndarray


def train(documents: DataFrame, max_patterns: int = 50_000) -> PersonalDataModel:
    """Train a PII model on the unlabelled `text` of all rows.

    Labeler reliabilities are fitted on all candidates, and the classifier on the `max_patterns`
    most frequent feature combinations. For a kind with no candidates, the labelers default to
    equal, moderate reliability, so two votes are required.
    """
    candidates = documents.select(
        F.explode(_extract_candidates(coalesce_empty("text"))).alias("candidate")
    )
    candidate_features = candidates.select(
        _extract_features(F.col("candidate")).alias("values")
    )
    patterns = materialize(candidate_features.groupBy("values").count())
    vote_counts = patterns.groupBy(F.slice("values", 1, 4).alias("values")).agg(
        F.sum("count")
    )
    kind_ids, votes, counts = _collect_patterns(vote_counts.orderBy("values"), 4)
    models = [
        fit_label_model(votes[kind_ids == i], counts[kind_ids == i])
        for i in range(len(KINDS))
    ]

    top_patterns = patterns.orderBy(F.desc("count"), "values").limit(max_patterns)
    kind_ids, values, counts = _collect_patterns(
        top_patterns, len(_FEATURE_CARDINALITIES)
    )
    labels = np.choose(kind_ids, [model.posteriors(values[:, :3]) for model in models])
    features = (
        kind_ids[:, None] * _FEATURE_OFFSETS[-1]
        + _FEATURE_OFFSETS[:-1]
        + np.insert(values, 0, 0, axis=1)
    )
    weights = fit_classifier(features, labels, counts, _vote_weights(models))
    return PersonalDataModel(
        {kind.name: model for kind, model in zip(KINDS, models)}, weights
    )


def find_pii(documents: DataFrame, model: PersonalDataModel) -> DataFrame:
    """Add a `spans` column of the PII in `text`, sorted by start offset, then by `KINDS` order.

    Each span has `start`, `end`, `kind`, `probability` and a `certain` flag. The flag marks
    well-formed emails, IP addresses, card numbers and international phone numbers, which are
    always reported. Spans of the same kind never overlap. Null or empty text yields no spans.
    """
    return documents.withColumn("spans", _detect_spans(coalesce_empty("text"), model))


def mask_pii(documents: DataFrame, model: PersonalDataModel) -> DataFrame:
    """Replace each PII span in `text` with a placeholder such as `[EMAIL]`, preserving nulls."""
    spans = merge_spans(_detect_spans(coalesce_empty("text"), model))
    masked = replace_spans(
        F.col("text"), spans, lambda s: F.format_string("[%S]", s["kind"])
    )
    return documents.withColumn("text", masked)


def _collect_patterns(patterns: DataFrame, width: int) -> tuple[np.ndarray, ...]:
    """Collect a bounded pattern table as arrays of kind IDs, other feature values and counts."""
    rows = patterns.collect()
    values = np.array([row[0] for row in rows], np.int64).reshape(-1, width)
    return values[:, 0], values[:, 1:], np.array([row[1] for row in rows], float)


def _vote_weights(models: list[LabelModel]) -> np.ndarray:
    """Return classifier weights that reproduce the label models' predictions."""
    weights = np.zeros((len(models), _FEATURE_OFFSETS[-1]))
    weights[:, : _FEATURE_OFFSETS[4]] = [
        [model.bias, *model.evidence.ravel()] for model in models
    ]
    return weights.ravel()


def _detect_spans(text: Column, model: PersonalDataModel) -> Column:
    weights = array_literal(model.weights.round(6).tolist(), "double")
    kind_names = F.lit([kind.name for kind in KINDS])
    certain_flags = F.lit([kind.certain for kind in KINDS])
    *offsets, weights_per_kind = _FEATURE_OFFSETS.tolist()

    def classify(candidate: Column, features: Column) -> Column:
        kind_id = candidate["rank"]
        log_odds = F.get(weights, kind_id * weights_per_kind)
        for i, offset in enumerate(offsets[1:], start=1):
            log_odds += F.get(
                weights, kind_id * weights_per_kind + offset + features[i]
            )
        is_certain = F.get(certain_flags, kind_id)
        span = F.struct(
            candidate["start"].alias("start"),
            candidate["end"].alias("end"),
            F.get(kind_names, kind_id).alias("kind"),
            (1 / (1 + F.exp(-log_odds))).alias("probability"),
            is_certain.alias("certain"),
        )
        return F.when(
            F.when(is_certain, features[1] == 2).otherwise(log_odds >= 0), span
        )

    spans = F.transform(
        F.sort_array(_extract_candidates(text)),
        lambda candidate: bind(
            _extract_features(candidate), lambda features: classify(candidate, features)
        ),
    )
    return F.array_compact(spans)


def _extract_candidates(text: Column) -> Column:
    def extract_for_trigger(trigger: str) -> Column:
        kinds = [
            (kind_id, kind)
            for kind_id, kind in enumerate(KINDS)
            if kind.trigger == trigger
        ]
        matches = F.concat(
            *(_find_matches(text, kind_id, kind.pattern) for kind_id, kind in kinds)
        )
        return F.when(text.rlike(trigger), matches).otherwise(
            F.array().cast(_CANDIDATES_SCHEMA)
        )

    return F.concat(
        *map(extract_for_trigger, dict.fromkeys(kind.trigger for kind in KINDS))
    )


def _find_matches(text: Column, kind_id: int, pattern: str) -> Column:
    """Find a pattern's matches, computing offsets from prefix sums of match and gap lengths."""

    def locate_matches(matches: Column, gaps: Column) -> Column:
        def build_candidate(end: Column, i: Column) -> Column:
            return F.struct(
                (end - F.length(F.get(matches, i))).alias("start"),
                F.lit(kind_id).alias("rank"),
                end.alias("end"),
                F.get(matches, i).alias("found"),
                F.right(F.get(gaps, i), F.lit(_CONTEXT_CHARS)).alias("before"),
            )

        lengths = F.transform(
            matches, lambda match, i: F.length(F.get(gaps, i)) + F.length(match)
        )
        return F.transform(prefix_sums(lengths), build_candidate)

    def to_candidates(matches: Column) -> Column:
        candidates = bind(
            F.split(text, pattern), lambda gaps: locate_matches(matches, gaps)
        )
        return F.when(F.size(matches) > 0, candidates).otherwise(
            F.array().cast(_CANDIDATES_SCHEMA)
        )

    return bind(F.regexp_extract_all(text, F.lit(pattern), 0), to_candidates)


def _extract_features(candidate: Column) -> Column:
    """Return the kind ID, the three votes shifted to 0-2, and hashed shape and preceding word."""
    found = candidate["found"]
    left_context = candidate["before"]

    def encode_vote(labeler: Callable[[PersonalDataKind], Column]) -> Column:
        by_kind = F.when(candidate["rank"] == 0, labeler(KINDS[0]))
        for kind_id, kind in enumerate(KINDS[1:], start=1):
            by_kind = by_kind.when(candidate["rank"] == kind_id, labeler(kind))
        return by_kind + 1

    def is_preceded_by(cues: str) -> Column:
        up_to_two_words = r"(?!\p{L})\P{L}*(\p{L}++\P{L}*){0,2}$"
        return left_context.rlike(rf"(?iu)(?<!\p{{L}})({cues}){up_to_two_words}")

    shape = F.regexp_replace(F.regexp_replace(found, r"\p{L}++", "a"), "[0-9]", "9")
    preceding_word = F.lower(F.regexp_extract(left_context, r"(\p{L}*+)\P{L}*+$", 1))
    return F.array(
        candidate["rank"],
        encode_vote(lambda kind: kind.form(found)),
        encode_vote(lambda kind: kind.gazetteer(found)),
        encode_vote(
            lambda kind: vote(
                is_preceded_by(kind.cues), is_preceded_by(kind.counter_cues)
            )
        ),
        F.pmod(F.hash(shape), _FEATURE_CARDINALITIES[4]),
        F.pmod(F.hash(preceding_word), _FEATURE_CARDINALITIES[5]),
    )
