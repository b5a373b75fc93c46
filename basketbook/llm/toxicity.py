"""Toxicity detection using a conditional random field (CRF) that tags toxic words.

Each word's features are the word itself, its two neighbours and its prefixes, which capture
inflected forms. Forward-backward marginals identify the toxic spans, and a logistic calibration
curve maps their sum and density to a document score. Scores depend only on the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketbook.functions.columns import unique_column_name
from basketbook.llm.chain import FEATURE_BITS, LinearChainCRF, TokenFeatures, fit_crf
from basketbook.llm.expressions import coalesce_empty
from basketbook.llm.words import (
    LETTERS_AND_DIGITS,
    TokenizedTexts,
    to_list_array,
    to_struct_array,
    make_text_udf,
    iter_chunks,
    segment_sums,
    hash_uint64,
)
from basketbook.sources.workspace import materialize

_STEM_BYTES = range(3, 9)
_BATCH_BYTES = 1 << 17
# A toxicity cue must be at least this many times as frequent in toxic texts as in clean ones.
_CUE_RATIO = 12
_MIN_MARGINAL = 0.001
# Digits beyond this precision would depend on a text's position in its batch.
_ROUND_DIGITS = 8
_PREDICTION_SCHEMA = (
    "score double, toxic_words double, spans array<struct<start: long, end: long>>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """A CRF tagger and the calibration `curve` that maps its marginals to a document score."""

    chain: LinearChainCRF
    curve: np.ndarray

    def judge(self, texts: pa.Array) -> pa.Array:
        """Predict the score, expected number of toxic words and toxic spans for each text."""
        words = TokenizedTexts(texts, LETTERS_AND_DIGITS)
        tokens = _extract_token_features(words)
        marginals, _ = self.chain.marginals(tokens)
        toxic_idx = np.flatnonzero(marginals >= 0.5)
        is_boundary = (
            np.diff(toxic_idx + words.text_of(toxic_idx), prepend=-2, append=-2) != 1
        )
        first = toxic_idx[is_boundary[:-1]]
        last = toxic_idx[is_boundary[1:]]
        start, end = words.offsets(first, last)
        return to_struct_array(
            score=_sigmoid(_calibration_features(marginals, tokens) @ self.curve).round(
                _ROUND_DIGITS
            ),
            toxic_words=segment_sums(marginals, words.bounds).round(_ROUND_DIGITS),
            spans=to_list_array(
                to_struct_array(start=start, end=end),
                np.searchsorted(first, words.bounds),
            ),
        )


def train(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = 4000,
    max_bytes: int = 4 << 20,
) -> ToxicityModel:
    """Train a model on the documents listed in `labels` (`doc_id`, `toxic` as 0 or 1).

    Uses a deterministic random sample of whole texts, capped at `max_rows` and `max_bytes` per
    class. Null IDs and labels are ignored, an ID with conflicting labels is treated as toxic, and
    duplicate texts count once. With no toxic examples, the model predicts nothing as toxic.
    """
    labelled = (
        labels.filter(F.col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg((F.max("toxic") == 1).alias("toxic"))
        .join(documents.select("doc_id").distinct(), "doc_id")
    )
    labelled = materialize(labelled)
    class_samples = [
        labelled.filter(F.col("toxic") == is_toxic)
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_rows)
        for is_toxic in (False, True)
    ]
    class_window = Window.partitionBy("toxic").orderBy(F.xxhash64("text"))
    text_bytes = F.octet_length("text")
    sample = (
        documents.select("doc_id", coalesce_empty("text").alias("text"))
        .join(F.broadcast(class_samples[0].union(class_samples[1])), "doc_id")
        .filter(text_bytes <= max_bytes)
        .select("text", "toxic")
        .distinct()
        .withColumn("bytes", F.sum(text_bytes).over(class_window))
        .filter(F.col("bytes") <= max_bytes)
        .select("text", "toxic", F.hash("text").alias("turn"))
        .toArrow()
        .sort_by([("turn", "ascending"), ("text", "ascending"), ("toxic", "ascending")])
    )
    toxic_share = labelled.agg(F.avg(F.col("toxic").cast("double"))).first()[0] or 0.0
    return fit(sample["text"].combine_chunks(), sample["toxic"].to_numpy(), toxic_share)


def score(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score` (0 to 1), the expected number of `toxic_words`, and the toxic `spans`.

    Each row's text is tagged in full. A null or empty text gets no spans and the same score as
    a text with no evidence of toxicity.
    """
    prediction_col = unique_column_name(documents, "verdict")
    scored = documents.withColumn(
        prediction_col, make_text_udf(model.judge, _PREDICTION_SCHEMA)("text")
    )
    fields = {
        name: F.col(prediction_col)[name] for name in ("score", "toxic_words", "spans")
    }
    return scored.withColumns(fields).drop(prediction_col)


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below `threshold`, with their columns unchanged."""
    scored = score(documents.select(F.struct("*").alias("row"), "text"), model)
    return scored.filter(F.col("score") < threshold).select("row.*")


def fit(texts: pa.Array, is_toxic: np.ndarray, toxic_share: float) -> ToxicityModel:
    """Fit a model to a sample, given the toxic fraction (`toxic_share`) of all labelled texts."""
    is_toxic = is_toxic.astype(np.bool_)
    tags = _infer_word_labels(TokenizedTexts(texts, LETTERS_AND_DIGITS), is_toxic)
    batches = []
    for (chunk,) in iter_chunks(texts, limit=_BATCH_BYTES):
        words = TokenizedTexts(chunk, LETTERS_AND_DIGITS)
        batches.append((_extract_token_features(words), tags[: len(words)]))
        tags = tags[len(words) :]
    crf = fit_crf(batches)
    features = [
        _calibration_features(crf.marginals(tokens)[0], tokens) for tokens, _ in batches
    ]
    class_sizes = np.maximum(np.bincount(is_toxic, minlength=2), 1)
    weights = (np.array([1 - toxic_share, toxic_share]) * len(is_toxic) / class_sizes)[
        is_toxic * 1
    ]
    return ToxicityModel(
        crf, _fit_calibration_curve(np.concatenate(features), is_toxic, weights)
    )


def _iter_word_forms(words: TokenizedTexts) -> Iterator[np.ndarray]:
    """Yield the full-word hashes, then the word prefixes for each length in `_STEM_BYTES`."""
    yield words.hashes()
    prefixes = words.heads()
    for length in _STEM_BYTES:
        yield prefixes & np.uint64((1 << 8 * length) - 1)


def _extract_token_features(words: TokenizedTexts) -> TokenFeatures:
    hashes, *prefixes = _iter_word_forms(words)
    prev_hashes = np.roll(hashes, 1)
    next_hashes = np.roll(hashes, -1)
    non_empty = np.diff(words.bounds) > 0
    prev_hashes[words.bounds[:-1][non_empty]] = next_hashes[
        words.bounds[1:][non_empty] - 1
    ] = 0
    features = np.empty((len(prefixes) + 3, len(words)), np.int32)
    for template, values in enumerate([hashes, prev_hashes, next_hashes, *prefixes]):
        features[template] = hash_uint64(values, template) >> (64 - FEATURE_BITS)
    return TokenFeatures(features, words.bounds)


def _infer_word_labels(words: TokenizedTexts, is_toxic: np.ndarray) -> np.ndarray:
    """Derive weak word labels from document labels by tagging the cues in toxic texts.

    A cue is a word or prefix that occurs in multiple toxic texts and is significantly
    overrepresented in them after correcting for multiple comparisons. Repeated phrases count
    once. A prefix qualifies only if its occurrences are spread over several words; otherwise it
    would also tag harmless words with the same prefix.
    """
    text_ids = np.repeat(
        np.arange(len(is_toxic), dtype=np.int32), np.diff(words.bounds)
    )
    hashes = words.hashes()
    trigrams = hash_uint64(
        hash_uint64(np.roll(hashes, 1), is_toxic[text_ids]) + hashes
    ) + np.roll(hashes, -1)
    unique_idx = np.sort(np.unique(trigrams, return_index=True)[1])
    toxic_idx = unique_idx[is_toxic[text_ids[unique_idx]]]
    clean_idx = unique_idx[~is_toxic[text_ids[unique_idx]]]
    base_rate = (len(toxic_idx) + 1) / (len(unique_idx) + 2)
    labels = np.zeros(len(words), np.bool_)
    _, word_ids, word_counts = np.unique(
        hashes[toxic_idx], return_inverse=True, return_counts=True
    )
    for template, forms in enumerate(_iter_word_forms(words)):
        vocab, first_idx, form_ids, toxic_counts = np.unique(
            forms[toxic_idx], True, True, True
        )
        clean_forms = np.sort(forms[clean_idx])
        clean_counts = (
            np.searchsorted(clean_forms, vocab, "right")
            - np.searchsorted(clean_forms, vocab)
            + 0.5
        )
        rate = toxic_counts / (toxic_counts + clean_counts)
        llr = toxic_counts * np.log(rate / base_rate) + clean_counts * np.log(
            (1 - rate) / (1 - base_rate)
        )
        other_text_counts = np.bincount(
            form_ids,
            text_ids[toxic_idx] != text_ids[toxic_idx][first_idx][form_ids],
            len(vocab),
        )
        is_frequent = toxic_counts / base_rate >= _CUE_RATIO * clean_counts / (
            1 - base_rate
        )
        is_diverse = (template == 0) | (
            np.bincount(form_ids, word_counts[word_ids], len(vocab))
            < toxic_counts**2 / 2
        )
        cues = vocab[
            is_frequent
            & is_diverse
            & (other_text_counts > 0)
            & (llr >= np.log(len(vocab) + 1))
        ]
        labels |= np.isin(forms, cues)
    return labels & is_toxic[text_ids]


def _calibration_features(marginals: np.ndarray, tokens: TokenFeatures) -> np.ndarray:
    """Aggregate token marginals into per-text features for the calibration curve.

    To keep low probabilities from accumulating in long or repetitive texts, marginals are
    squared, and a phrase repeated n times in a text contributes with a total weight of sqrt(n).
    """
    candidates = np.flatnonzero(marginals >= _MIN_MARGINAL)
    text_ids = np.searchsorted(tokens.bounds, candidates, "right") - 1
    trigrams = text_ids.astype(np.uint64)
    for word_hashes in tokens.features[:3, candidates]:
        trigrams = hash_uint64(trigrams, word_hashes)
    _, trigram_ids, counts = np.unique(
        trigrams, return_inverse=True, return_counts=True
    )
    mass = np.bincount(
        text_ids,
        marginals[candidates] ** 2 / np.sqrt(counts[trigram_ids]),
        len(tokens.bounds) - 1,
    )
    density = 100 * mass / (np.diff(tokens.bounds) + 20)
    return np.column_stack([np.ones(len(mass)), np.log1p(mass), np.log1p(density)])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logits, -35, 35)))


def _fit_calibration_curve(
    features: np.ndarray, is_toxic: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression using Newton's method.

    Coefficients are L2-regularised towards a prior whose score increases with the marginals.
    """
    prior = np.array([-4.0, 2.0, 3.0])
    l2_penalty = 0.2
    coefs = prior
    for _ in range(60):
        probs = _sigmoid(features @ coefs)
        gradient = features.T @ (weights * (is_toxic - probs)) - l2_penalty * (
            coefs - prior
        )
        hessian = (
            features.T * (weights * probs * (1 - probs))
        ) @ features + l2_penalty * np.eye(len(coefs))
        step = np.linalg.solve(hessian, gradient)
        coefs = coefs + step / max(1.0, np.abs(step).max())
    return coefs
