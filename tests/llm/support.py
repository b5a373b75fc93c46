"""Synthetic text generation and pure-Python tokenization helpers for the corpus tests."""

import random
import re
import string

DOCUMENT_SCHEMA = "doc_id long, text string"
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Disable automatic broadcast joins and partition coalescing so shuffles span multiple tasks.
LARGE_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
}


def ascii_lower(text):
    return (text or "").translate(_LOWER)


def split_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


def generate_text(seed, num_words):
    """Generate a reproducible text of `num_words` synthetic words, each of one to four syllables."""
    rng = random.Random(seed)
    syllables = "ba de ki lo mu ña pré schu ta vö".split()
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return " ".join(words)


def with_extra_columns(df, *names):
    """Add literal columns to test for name collisions with an operator's internal columns."""
    return df.selectExpr("*", *(f"'{name}' AS `{name}`" for name in names))
