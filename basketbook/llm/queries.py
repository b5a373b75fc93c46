"""Queries that run the corpus operators with production settings on a source directory.

The directory contains `documents` (doc_id, text, lang, source, n_chars), `benchmark` (item_id,
text), `labels` (doc_id, toxic) and `pages` (page_id, url, html), each as `<name>.parquet`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketbook.llm import (
    decontamination,
    jaccard,
    language_model,
    mixing,
    personal_data,
    style_tree,
    toxicity,
    warc,
)
from basketbook.llm.personal_data_kinds import KINDS
from basketbook.llm.shingles import JaccardSimilarity
from basketbook.sources.workspace import resolve_target_folder


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Count the words in each document covered by a benchmark 10-gram or a whole benchmark item.

    `items_sha256` is a digest of the matched item IDs, which makes runs easy to compare.
    """
    leaks = decontamination.find_leaks(
        read_table(spark, source, "documents"), read_table(spark, source, "benchmark")
    )
    return leaks.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        _list_digest(F.col("item_ids")).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def archived_pages(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write all pages to a WARC archive under `target` and read back its record index."""
    archive_path = f"{resolve_target_folder(spark, target)}/pages_archive"
    warc.write_archive(read_table(spark, source, "pages"), archive_path)
    return warc.read_archive_index(spark, archive_path).drop("url")


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Return the word count taken from each document, with source weights cycling 5, 2, 1."""
    mix_plan = mixing.plan_mix(read_table(spark, source, "documents"))
    taken = (F.col("size") * F.col("copies")).alias("taken")
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", taken, "source", "copies"
    )


def personal_data_spans(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's PII spans as `kind:start:end`, with counts per high-confidence kind.

    `base_sha256` is a digest of the high-confidence (`certain`) spans, which do not depend on the
    trained model.
    """
    documents = read_table(spark, source, "documents")
    detections = personal_data.find_pii(documents, personal_data.train(documents))
    certain_spans = F.filter("spans", lambda span: span["certain"])

    def format_spans(spans: Column) -> Column:
        return F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )

    def count_spans(kind: str) -> Column:
        return F.size(F.filter(certain_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    return detections.select(
        "doc_id",
        *(
            count_spans(kind.name).alias(f"n_{kind.name}")
            for kind in KINDS
            if kind.certain
        ),
        _list_digest(format_spans(certain_spans)).alias("base_sha256"),
        F.array_join(format_spans(F.col("spans")), ",").alias("spans"),
    )


def near_copy_components(spark: SparkSession, source: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard threshold of 0.85 on 4-word shingles."""
    clusters = jaccard.cluster_near_duplicates(
        read_table(spark, source, "documents"), JaccardSimilarity(4, 0.85)
    )
    return clusters.select("doc_id", "n_shingles", "component_id")


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's toxicity score and toxic spans, holding out 20% of the labels."""
    documents = read_table(spark, source, "documents")
    held_out = _in_first_fold(5)
    model = toxicity.train(
        documents, read_table(spark, source, "labels").filter(~held_out)
    )
    spans = F.transform(
        "spans", lambda span: F.concat_ws(":", span["start"], span["end"])
    )
    return toxicity.score(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        F.array_join(spans, ",").alias("spans"),
    )


def language_model_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document with language models trained on the corpus, holding out 10% of it."""
    scored = language_model.score_texts(
        read_table(spark, source, "documents"), ~_in_first_fold(10)
    )
    return scored.select(
        "doc_id", (~F.col("training")).alias("held_out"), *scored.columns[2:]
    )


def page_main_texts(spark: SparkSession, source: str) -> DataFrame:
    """Extract the main text of each page, removing site boilerplate."""
    texts = style_tree.extract_main_text(read_table(spark, source, "pages"))
    return texts.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def _in_first_fold(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == 0


def _list_digest(entries: Column) -> Column:
    return F.sha2(F.array_join(entries, ","), 256)
