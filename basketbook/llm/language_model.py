"""Text scoring by code length under context-tree weighting, with a word unigram baseline."""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketbook.functions.columns import coalesce_false, coalesce_zero
from basketbook.llm.context_tree import compute_code_lengths, grams_of
from basketbook.llm.tallies import KeyLookup, sum_lookup_values, count_keys
from basketbook.llm.words import NOT_SPACE, TokenizedTexts
from basketbook.sources.workspace import materialize

_SMOOTHING = 0.1
_END_TOKEN = 0


def score_texts(
    documents: DataFrame,
    training: Column,
    depth: int = 4,
    broadcast_keys: int = 1 << 20,
) -> DataFrame:
    """Train on the rows where `training` is true, then score the full `text` of every row.

    A-Z is lowercased first. Returns `doc_id`, `training` and these columns for each row:

    - `score`: the log10 probability of the text's bytes and end marker, weighted over all
      contexts of up to `depth` bytes. `bits_per_byte` is the code length per symbol, including
      the end marker.
    - `base_score`: the log10 probability under a word unigram model with add-0.1 smoothing.
      Tokens are the whitespace-separated words plus an end token. `n_tokens` counts the text's
      tokens, `n_known` those seen in training, and `train_tokens` all tokens in the training rows.

    A null text is treated as empty, so only its end marker is scored. Duplicate rows are counted
    separately. Without training rows, every byte costs 8 bits. At most `broadcast_keys` n-grams
    and as many words are broadcast; this limit does not affect the result.
    """
    training = coalesce_false(training)
    byte_ngrams = partial(grams_of, depth=depth)
    ngram_counts = materialize(count_keys(documents, training, byte_ngrams))
    vocabulary = materialize(
        count_keys(documents, training, _tokenize).filter(F.col("count") > 0)
    )
    train_tokens, vocab_size = vocabulary.agg(
        coalesce_zero(F.sum("count")), F.count("*")
    ).first()
    # Log-probability gain of a known token over an out-of-vocabulary (OOV) token.
    gain = F.log10(F.col("count") / _SMOOTHING + 1)
    oov_log_prob = math.log10(
        _SMOOTHING / (train_tokens + _SMOOTHING * (vocab_size + 1))
    )
    lookups = {
        "bytes": KeyLookup(
            byte_ngrams, materialize(compute_code_lengths(ngram_counts, depth))
        ),
        "words": KeyLookup(_tokenize, vocabulary.withColumn("value", gain)),
    }
    input_df = documents.select("doc_id", training.alias("training"), "text")
    return sum_lookup_values(input_df, lookups, broadcast_keys).select(
        "doc_id",
        "training",
        F.col("words.keys").alias("n_tokens"),
        F.col("words.known").alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("words.total") + F.col("words.keys") * oov_log_prob).alias("base_score"),
        (F.col("bytes.total") * -math.log10(2)).alias("score"),
        (F.col("bytes.total") / F.col("bytes.keys")).alias("bits_per_byte"),
    )


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = TokenizedTexts(texts, NOT_SPACE)
    tokens = np.insert(words.hashes().view(np.int64), words.bounds[1:], _END_TOKEN)
    return tokens, words.bounds + np.arange(len(words.bounds))
