"""Count 64-bit keys extracted from texts, and sum lookup table values over each text's keys.

Lookup tables grow with the corpus and stay distributed. Only a bounded number of the most frequent
keys are broadcast; the rest are looked up with a join, so the sums are exact at any scale.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketbook.functions.columns import coalesce_zero
from basketbook.llm.words import (
    to_list_array,
    to_struct_array,
    limit_arrow_batch_size,
    make_text_udf,
    iter_chunks,
    segment_sums,
)
from basketbook.operators.joins import lookup
from basketbook.sources.workspace import materialize

# Maps a batch of texts to a flat array of keys and the offsets that delimit each text's keys.
KeyExtractor = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

_COUNT_CHUNK_BYTES = 2 << 20
_MAX_BUFFERED_KEYS = 2 << 20


class KeyLookup(NamedTuple):
    """A key extractor and its lookup `table`, with columns `key`, `value` and `uses`."""

    keys_of: KeyExtractor
    table: DataFrame


def count_keys(
    documents: DataFrame, is_training: Column, extract_keys: KeyExtractor
) -> DataFrame:
    """Count occurrences of each `key` in the training rows (`count`) and in all rows (`uses`)."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            training_mask = batch["training"].to_numpy(zero_copy_only=False)
            for flag in (True, False):
                for (texts,) in iter_chunks(
                    batch["text"].filter(training_mask == flag),
                    limit=_COUNT_CHUNK_BYTES,
                ):
                    keys, counts = np.unique(extract_keys(texts)[0], return_counts=True)
                    buffer.append(np.stack([keys, counts * flag, counts]))
                    if sum(part.shape[1] for part in buffer) >= _MAX_BUFFERED_KEYS:
                        yield _merge_partial_counts(buffer)
                        buffer = []
        if buffer:
            yield _merge_partial_counts(buffer)

    limit_arrow_batch_size(documents.sparkSession)
    return (
        documents.select("text", is_training.alias("training"))
        .mapInArrow(count_partition, "key long, count long, uses long")
        .groupBy("key")
        .agg(F.sum("count").alias("count"), F.sum("uses").alias("uses"))
    )


def _merge_partial_counts(partial_counts: list[np.ndarray]) -> pa.RecordBatch:
    keys, *count_arrays = np.concatenate(partial_counts, axis=1)
    unique_keys, inverse = np.unique(keys, return_inverse=True)
    sums = (
        np.bincount(inverse, counts, len(unique_keys)).astype(np.int64)
        for counts in count_arrays
    )
    return pa.record_batch([unique_keys, *sums], ["key", "count", "uses"])


def sum_lookup_values(
    documents: DataFrame, lookups: Mapping[str, KeyLookup], max_broadcast_keys: int
) -> DataFrame:
    """Replace `text` with one struct column per lookup, named after its entry in `lookups`.

    Each struct holds the text's key count (`keys`), the number found in the lookup table
    (`known`), and the sum of their values (`total`).
    """
    partial_sums = {
        name: _make_partial_sum_udf(spec, max_broadcast_keys)("text")
        for name, spec in lookups.items()
    }
    partial_df = materialize(
        documents.withColumns(partial_sums)
        .drop("text")
        .withColumn("row", F.monotonically_increasing_id())
    )
    result = partial_df.withColumns(
        {name: F.col(name).dropFields("rest") for name in lookups}
    )
    for name, spec in lookups.items():
        remaining_keys = partial_df.select(
            "row", F.explode(f"{name}.rest").alias("key")
        )
        remaining_sums = (
            lookup(remaining_keys, spec.table.select("key", "value"), "key", "inner")
            .groupBy("row")
            .agg(F.count("*").alias("known"), F.sum("value").alias("total"))
        )
        merged = F.col(name)
        for field in ("known", "total"):
            merged = merged.withField(field, F.col(name)[field] + coalesce_zero(field))
        result = (
            result.join(remaining_sums, "row", "left")
            .withColumn(name, merged)
            .drop("known", "total")
        )
    return result.drop("row")


def _collect_top_keys(table: DataFrame, max_keys: int) -> pa.Table:
    """Collect up to `max_keys` of the most frequent keys, using a histogram to avoid a sort."""
    bucket = F.floor(8 * F.log2("uses"))
    min_bucket, num_rows = float("inf"), 0
    for bucket_id, count in sorted(
        table.groupBy(bucket).count().collect(), reverse=True
    ):
        if (num_rows := num_rows + count) <= max_keys:
            min_bucket = bucket_id
    return table.where(bucket >= min_bucket).select("key", "value").toArrow()


def _make_partial_sum_udf(
    spec: KeyLookup, max_broadcast_keys: int
) -> Callable[..., Column]:
    top_keys = _collect_top_keys(spec.table, max_broadcast_keys)
    extract_keys = spec.keys_of
    index = pd.Index(top_keys["key"].to_numpy())
    values = np.append(top_keys["value"].to_numpy(), 0.0)

    def compute_partial_sums(texts: pa.Array) -> pa.Array:
        keys, bounds = extract_keys(texts)
        positions = index.get_indexer(keys)
        missing = np.flatnonzero(positions < 0)
        missing_bounds = np.searchsorted(missing, bounds)
        return to_struct_array(
            keys=np.diff(bounds),
            known=np.diff(bounds - missing_bounds),
            total=segment_sums(values[positions], bounds),
            rest=to_list_array(keys[missing], missing_bounds),
        )

    return make_text_udf(
        compute_partial_sums, "keys long, known long, total double, rest array<long>"
    )
