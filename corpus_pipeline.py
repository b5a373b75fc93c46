"""From raw documents to a training mix: filter, deduplicate, decontaminate, mask and mix.

Each stage takes the Spark session, the previous stage's output, and the directory containing
the `labels` and `benchmark` tables. Any model or statistics it needs are fitted on its own input.
Null and empty texts pass through unchanged, as do extra columns.

    spark-submit corpus_pipeline.py SOURCE_FOLDER TARGET_FOLDER
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketbook.functions.columns import unique_column_name
from basketbook.llm import decontamination, jaccard, mixing, personal_data, toxicity
from basketbook.llm.queries import read_table
from basketbook.llm.shingles import JaccardSimilarity
from basketbook.session import start_session
from basketbook.sources.stored import publish
from basketbook.sources.workspace import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop any document it flags."""
    return toxicity.drop_toxic(
        docs, toxicity.train(docs, read_table(spark, sf_dir, "labels"))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster (Jaccard >= 0.8 on five-word shingles)."""
    return jaccard.drop_near_duplicates(docs, JaccardSimilarity(words=5, least=0.8))


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that match benchmark items and drop mostly contaminated documents."""
    benchmark_df = read_table(spark, sf_dir, "benchmark")
    return _apply_text_edit(
        docs, lambda df: decontamination.remove_leaks(df, benchmark_df)
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each PII span with a placeholder for its type, such as `[EMAIL]`."""
    model = personal_data.train(docs)
    return _apply_text_edit(docs, lambda df: personal_data.mask_pii(df, model))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample documents to match source weights that cycle through 5, 2 and 1."""
    return mixing.mix(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", remove_benchmark_passages),
    ("personal_data", mask_personal_data),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline and overwrite the `training_mix` table in the target directory."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "source", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("target", help="the folder for the table training_mix")
    args = parser.parse_args()
    mixed_df = run(start_session("corpus pipeline"), args.source)
    publish(mixed_df, args.target, "training_mix")


def _apply_text_edit(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a text transformation and update `n_chars` for rows whose text length changed."""
    old_length_col = unique_column_name(docs, "length_before")
    length = F.length("text").cast("long")
    n_chars = F.when(length != F.col(old_length_col), length).otherwise(
        F.col("n_chars")
    )
    return (
        transform(docs.withColumn(old_length_col, length))
        .withColumn("n_chars", n_chars)
        .drop(old_length_col)
    )


if __name__ == "__main__":
    main()
