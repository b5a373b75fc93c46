"""Distributed prefix index that generates candidates for the Jaccard similarity join.

All sets use one global shingle order, rarest first. Matching sets then share several shingles
within their short prefixes, so only prefixes are indexed. Sets whose longest posting list starts
with the same set form a family, which groups near-duplicates, and each family is split into packs
that fit in one task. Each posting list is summarised as one block per family. A probe skips a
whole block if its own position, or the block's best position, leaves too few shingles to match.

The shingle order and family assignment affect only performance, never the result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketbook.llm.bloom import apply_bloom_filter
from basketbook.llm.expressions import text_digest
from basketbook.llm.shingles import JaccardSimilarity
from basketbook.llm.words import (
    to_list_array,
    to_struct_array,
    lengths_to_offsets,
    limit_arrow_batch_size,
    make_text_udf,
    iter_chunks,
)
from basketbook.operators.joins import lookup
from basketbook.sources.workspace import materialize

# Frequencies are bucketed by the top hash bits, which caps the table at 2**22 slots.
_SLOT_SHIFT = 42
_WINDOW_CHUNKS = 32
_MIN_REPEATS = 3
# Prefix length and minimum prefix overlap each grow by one per this many required shared shingles.
_SHINGLES_PER_PREFIX_MATCH = 20
# Minimum effective set size, which bounds the number of sets in a pack.
_MIN_VOLUME = 256
# Family members whose sizes differ by this fraction fall into different blocks.
_SIZE_STEP = 0.01


def build_distinct_sets(
    documents: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return `node`, `digest`, lowest `doc_id`, `copies`, `size` and `prefix` per distinct text."""
    log_frequencies = _estimate_log_frequencies(documents, similarity)
    numerator, denominator = similarity.ratio

    def compute_prefixes(texts: pa.Array) -> pa.Array:
        sizes, prefixes = [], []
        for shingles in similarity.sets(texts):
            sort_keys = (
                log_frequencies[shingles >> _SLOT_SHIFT].astype(np.uint64) << 58
                | shingles >> 6
            )
            min_overlap = -(-len(shingles) * numerator // denominator)
            length = (
                len(shingles)
                - min_overlap
                + 1
                + min_overlap // _SHINGLES_PER_PREFIX_MATCH
            )
            sizes.append(len(shingles))
            prefixes.append(np.sort(sort_keys)[:length].view(np.int64))
        prefix_array = to_list_array(
            np.concatenate(prefixes),
            lengths_to_offsets([len(prefix) for prefix in prefixes]),
        )
        return to_struct_array(size=np.array(sizes), prefix=prefix_array)

    size_and_prefix = make_text_udf(compute_prefixes, "size long, prefix array<long>")(
        "text"
    )
    return materialize(
        documents.select(
            "doc_id", text_digest("text").alias("digest"), size_and_prefix.alias("set")
        )
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.count("*").alias("copies"),
            F.any_value("set.size").alias("size"),
            F.any_value("set.prefix").alias("prefix"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )


def assign_families(sets: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    """Return each `node` that passes the prefix filter, with its `size`, `family` and `entries`.

    `entries` holds the `token` and `position` of each prefix shingle shared with another prefix.
    """
    entries = sets.select(
        "node", "size", F.posexplode("prefix").alias("position", "token")
    )
    shared_tokens = materialize(
        entries.groupBy("token")
        .agg(F.count("*").alias("length"))
        .filter(F.col("length") > 1)
    )
    shared_entries = materialize(
        lookup(
            apply_bloom_filter(entries, shared_tokens, "token"),
            shared_tokens,
            "token",
            "inner",
        )
    )
    longest_then_earliest = F.shiftleft("length", 24) - F.col("position")
    candidates = (
        shared_entries.repartition("node")
        .groupBy("node", "size")
        .agg(
            F.sort_array(F.collect_list(F.struct("token", "position"))).alias(
                "entries"
            ),
            F.max_by("token", longest_then_earliest).alias("token"),
        )
        .filter(F.size("entries") >= _min_prefix_overlap(F.col("size"), similarity))
    )
    family_by_token = shared_entries.groupBy("token").agg(
        F.min_by("node", "position").alias("family")
    )
    return materialize(
        lookup(candidates, family_by_token, "token", "inner").drop("token")
    )


def total_volume() -> Column:
    """Return an aggregate that estimates a group's task load from the `size` of its sets."""
    return F.sum(F.greatest("size", F.lit(_MIN_VOLUME)))


def summarise_families(assignments: DataFrame, shingles_per_pack: int) -> DataFrame:
    """Return `state`, `volume`, number of `packs` and representative set (`hub`) per `family`."""
    return materialize(
        assignments.groupBy("family", "state")
        .agg(
            total_volume().alias("volume"),
            F.max_by("node", F.size("entries") / (F.col("size") + _MIN_VOLUME)).alias(
                "hub"
            ),
        )
        .withColumn("packs", F.ceil(F.col("volume") / shingles_per_pack))
    )


def family_members(
    assignments: DataFrame, families: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return each `node` with its `size`, `reach` and `pack`, joined to its family's columns."""
    max_match_size = _max_match_size(F.array_min("entries.position"), similarity).alias(
        "reach"
    )
    members = lookup(
        assignments.select("node", "family", "size", max_match_size),
        families,
        "family",
        "inner",
    )
    return members.withColumn("pack", assigned_pack())


def assigned_pack() -> Column:
    """Hash-partition each `node` into one of its family's `packs`."""
    return F.pmod(F.xxhash64("node"), "packs")


def apply_positional_filter(members: DataFrame) -> DataFrame:
    """Keep members whose prefix positions allow a match within their own family.

    Texts that share a passage but add too many unique words form one large family with no
    matches. This filter prunes them by checking just one block per size bucket.
    """
    size_bucket = F.floor(F.log("size") / _SIZE_STEP)
    blocks = members.groupBy(F.col("family").alias("home"), size_bucket).agg(
        *_block_bounds()
    )
    return members.join(
        blocks,
        (F.col("family") == F.col("home")) & _passes_positional_filter(),
        "left_semi",
    )


def cross_family_probes(
    assignments: DataFrame, families: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Pair each `node` with every larger `family` that may hold a match, and its `packs` count.

    Blocks are self-joined first, so an entry is shuffled only if its posting list has a block
    to probe.
    """
    max_match_size = _max_match_size(F.col("position"), similarity)
    entries = assignments.select("*", F.inline("entries")).withColumn(
        "reach", max_match_size
    )
    blocks = entries.groupBy("family", "token").agg(*_block_bounds())
    blocks = materialize(lookup(blocks, families.drop("hub"), "family", "inner"))
    family_order = F.struct("volume", "family")
    block_key = F.struct("family", "token").alias("block")
    block_pairs = materialize(
        lookup(
            blocks.select("token", block_key, family_order.alias("own")),
            blocks,
            "token",
            "inner",
        )
        .filter(F.col("own") < family_order)
        .select("block", "family", "packs", "least_size", "best_reach")
    )
    probes = apply_bloom_filter(
        entries.select(block_key, "node", "size", "reach"), block_pairs, "block"
    )
    return (
        probes.join(block_pairs, "block")
        .groupBy("node", "size", "family", "packs")
        .agg(
            F.count("*").alias("shared"),
            F.bool_or(_passes_positional_filter()).alias("in_reach"),
        )
        .filter(
            F.col("in_reach")
            & (F.col("shared") >= _min_prefix_overlap(F.col("size"), similarity))
        )
        .select("node", "size", "family", "packs")
    )


def _max_match_size(position: Column, similarity: JaccardSimilarity) -> Column:
    """Return the maximum size of a matching set if the first shared shingle is at `position`."""
    numerator, denominator = similarity.ratio
    return F.floor(
        (F.col("size") - position) * (numerator + denominator) / numerator
    ) - F.col("size")


def _block_bounds() -> tuple[Column, Column]:
    return F.min("size").alias("least_size"), F.max("reach").alias("best_reach")


def _passes_positional_filter() -> Column:
    return (F.col("least_size") <= F.col("reach")) & (
        F.col("size") <= F.col("best_reach")
    )


def _min_prefix_overlap(size: Column, similarity: JaccardSimilarity) -> Column:
    """Return how many prefix shingles a set must share with even its smallest possible match."""
    numerator, denominator = similarity.ratio
    return 1 + F.floor(
        size * numerator**2 / (denominator**2 * _SHINGLES_PER_PREFIX_MATCH)
    )


def _estimate_log_frequencies(
    documents: DataFrame, similarity: JaccardSimilarity
) -> np.ndarray:
    """Estimate floor(log2(frequency)) per hash slot from shingles repeated among nearby texts."""

    def count_repeats(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (texts for batch in batches for (texts,) in iter_chunks(batch["text"]))
        while sets := [
            s for t in islice(chunks, _WINDOW_CHUNKS) for s in similarity.sets(t)
        ]:
            shingles = np.concatenate(sets)
            lag = _MIN_REPEATS - 1
            sets.clear()
            shingles.sort()
            repeated = shingles[lag:][shingles[lag:] == shingles[:-lag]]
            slots, counts = np.unique(repeated >> _SLOT_SHIFT, return_counts=True)
            yield pa.record_batch(
                {"slot": slots.astype(np.int32), "count": counts + lag}
            )

    limit_arrow_batch_size(documents.sparkSession)
    log_count = F.least(F.floor(F.log2(F.sum("count"))), F.lit(31)).cast("byte")
    slot_counts = documents.select("text").mapInArrow(
        count_repeats, "slot int, count long"
    )
    frequency_table = (
        slot_counts.groupBy("slot").agg(log_count.alias("level")).toArrow()
    )
    log_frequencies = np.zeros(1 << (64 - _SLOT_SHIFT), np.uint8)
    log_frequencies[frequency_table["slot"].to_numpy()] = frequency_table[
        "level"
    ].to_numpy()
    return log_frequencies
