"""Mix sources to target weights by upsampling and downsampling their documents.

Uses only DataFrame functions and scales to any number of sources: ranking and budget allocation
use distributed running sums, and Spark broadcasts the sampling rates only if the table is small.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketbook.functions.chance import hash_uniform
from basketbook.functions.columns import coalesce_zero, unique_column_name
from basketbook.operators.joins import lookup_group
from basketbook.operators.ordered import with_window_columns, with_row_number
from basketbook.sources.workspace import materialize


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a weighted mix of sources.

    `weights` is either a mapping from source to weight (unlisted sources get 0) or a sequence
    cycled over the sources in code point order, nulls last. The word budget is `volume` times the
    corpus word count, allocated by weight. Each source is capped at `max_repeats` times its own
    word count, and any excess is redistributed to the other sources by weight.

    Sampling variance can put a source with few documents far from its target, so each source
    uses the best of `draws` consecutive seeds, starting at `seed`.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (5, 2, 1)
    volume: float = 1.0
    max_repeats: float = 3.0
    seed: int = 0
    draws: int = 16

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if (
            not weights
            or min(*weights, self.volume, self.max_repeats) < 0
            or self.draws < 1
        ):
            raise ValueError("a recipe needs weights, a draw, and no negative figure")


def plan_mix(documents: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Return `doc_id`, `source`, `size`, `source_size`, `target`, `rate` and `copies` per row.

    Sizes are whitespace-delimited word counts (0 for null text). A source's `rate` is its `target`
    divided by its size. Each row gets floor(rate) copies, plus one with probability equal to the
    fractional part. Sampling hashes the ID and text, so it is deterministic; duplicate rows are
    counted separately but get the same number of copies. A null source is treated as a regular
    source, and a source with no words gets no copies.
    """
    sizes = _sizes(documents)
    with_rates = lookup_group(sizes, _compute_sampling_rates(sizes, config), ["source"])
    copies = _sample_copy_count(F.col("rate"), F.col("seed"), F.col("ticket")).alias(
        "copies"
    )
    return with_rates.select(
        "doc_id", "source", "size", "source_size", "target", "rate", copies
    )


def mix(documents: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Replicate each row according to `plan_mix`, adding a 1-based `copy` index."""
    temp_col = unique_column_name(documents, "own")
    rates = _compute_sampling_rates(_sizes(documents), config)
    rates = rates.select("source", F.struct("rate", "seed").alias(temp_col))
    copies = _sample_copy_count(
        F.col(temp_col)["rate"], F.col(temp_col)["seed"], _sampling_key()
    )
    return (
        lookup_group(documents, rates, ["source"])
        .withColumn(temp_col, copies)
        .filter(F.col(temp_col) > 0)
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col(temp_col))))
        .drop(temp_col)
    )


def _sampling_key() -> Column:
    return F.xxhash64("doc_id", "text")


def _sample_copy_count(rate: Column, seed: Column, sampling_key: Column) -> Column:
    return F.floor(rate) + (
        hash_uniform(seed.cast("long"), sampling_key) < rate % 1
    ).cast("long")


def _sizes(documents: DataFrame) -> DataFrame:
    word_count = coalesce_zero(
        F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))
    ).cast("long")
    return materialize(
        documents.select(
            "doc_id",
            "source",
            word_count.alias("size"),
            _sampling_key().alias("ticket"),
        )
    )


def _compute_sampling_rates(sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Return each source's size, target, rate and the seed that best matches the target."""
    sources = materialize(
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    rates = _with_targets(_with_weights(sources, config.weights), config)

    def evaluate_seed(seed: Column) -> Column:
        sampled_words = F.sum(
            F.col("size") * _sample_copy_count(F.col("rate"), seed, F.col("ticket"))
        )
        return F.struct(
            F.abs(sampled_words - F.col("target")).alias("miss"), seed.alias("seed")
        )

    trials = F.array(
        *(evaluate_seed(F.lit(config.seed + draw)) for draw in range(config.draws))
    )
    return materialize(
        lookup_group(sizes, rates, ["source"])
        .groupBy(*rates.columns)
        .agg(F.array_min(trials)["seed"].alias("seed"))
    )


def _with_weights(sources: DataFrame, weights: Mapping | Sequence) -> DataFrame:
    if isinstance(weights, Mapping):
        weight = F.when(F.isnull("source"), float(weights.get(None, 0)))
        for source in sorted(weights.keys() - {None}):
            weight = weight.when(F.col("source") == source, float(weights[source]))
        return sources.withColumn("weight", weight.otherwise(0.0))
    ranked = with_row_number(sources, "rank", [F.col("source").asc_nulls_last()])
    index = ((F.col("rank") - 1) % len(weights)).cast("int")
    return ranked.withColumn(
        "weight", F.get(F.lit(list(map(float, weights))), index)
    ).drop("rank")


def _with_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Allocate the word budget by weight, using closed-form rather than iterative water-filling.

    Sources reach their caps in order of cap / weight. If the first few are capped, the rest split
    the remaining budget; the correct words per unit weight is the maximum over all such splits.
    """
    size = F.col("source_size")
    weight = F.col("weight")
    cap = size * float(config.max_repeats)
    total_words, total_weight = sources.agg(F.sum(size), F.sum(weight)).first()
    running_totals = with_window_columns(
        sources.filter(weight > 0),
        [cap / weight, F.col("source")],
        sums={"limits": cap, "weights": weight},
    )
    remaining_words = (total_words or 0) * float(config.volume) - (
        F.col("limits") - cap
    )
    remaining_weight = F.greatest(
        (total_weight or 0.0) - (F.col("weights") - weight), weight
    )
    words_per_weight = (
        running_totals.agg(F.max(remaining_words / remaining_weight)).first()[0] or 0.0
    )
    target = F.least(cap, weight * words_per_weight)
    rate = F.least(
        coalesce_zero(F.try_divide(target, size)), F.lit(float(config.max_repeats))
    )
    return sources.select("source", size, target.alias("target"), rate.alias("rate"))
