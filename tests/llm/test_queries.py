"""Test the corpus queries on the sample tables and the pipeline on synthetic data."""

import html
import re
from importlib.resources import files

import duckdb
import pytest

import corpus_pipeline
from basketbook.llm import queries
from basketbook.sources.workspace import materialize
from tests.llm.support import generate_text, split_on_whitespace
from tests.llm.test_toxicity import generate_labelled_texts
from tests.support import assert_same_rows, collect_rows

FULL_DOCUMENT_SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, spans string"
)


@pytest.mark.parametrize(
    "query",
    [
        queries.benchmark_contamination,
        queries.archived_pages,
        queries.near_copy_components,
    ],
)
def test_query_matches_reference_sql(spark, sample_source, query):
    with duckdb.connect() as conn:
        for table in ("documents", "benchmark", "pages"):
            conn.execute(
                f"CREATE VIEW {table} AS FROM '{sample_source}/{table}.parquet'"
            )
        sql_path = files("basketbook.llm") / "sql" / f"{query.__name__}.sql"
        expected = conn.sql(sql_path.read_text("utf-8"))
        actual = query(spark, sample_source)
        assert actual.columns == expected.columns
        assert_same_rows(collect_rows(actual), expected.fetchall())


def test_toxicity_classifier_meets_f1_threshold_on_held_out_labels(
    spark, sample_source
):
    labels_df = queries.read_table(spark, sample_source, "labels")
    scored_df = (
        queries.toxicity_scores(spark, sample_source)
        .join(labels_df, "doc_id")
        .filter("held_out")
    )
    outcomes = [(row.toxic, row.predicted) for row in scored_df.collect()]
    true_positives = outcomes.count((1, 1))
    assert (
        2
        * true_positives
        / (2 * true_positives + outcomes.count((1, 0)) + outcomes.count((0, 1)))
        >= 0.8
    )


def test_extracted_main_text_matches_article_content(spark, sample_source):
    expected = []
    for page in queries.read_table(spark, sample_source, "pages").collect():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page.page_id, page.url, text, len(text)))
    assert_same_rows(
        collect_rows(queries.page_main_texts(spark, sample_source)), expected
    )


def test_mix_meets_source_targets_within_tolerance(spark, sample_source):
    totals_df = (
        queries.source_mix(spark, sample_source)
        .groupBy("source", "target")
        .sum("taken")
    )
    assert all(
        actual == pytest.approx(target, rel=0.1)
        for _, target, actual in totals_df.collect()
    )


def write_corpus(spark, output_dir, rows, labels, benchmark_items):
    rows = [
        (doc_id, text, None, "web", len(text or ""), "extra") for doc_id, text in rows
    ]
    tables = {
        "documents": spark.createDataFrame(rows, FULL_DOCUMENT_SCHEMA),
        "labels": spark.createDataFrame(labels, "doc_id long, toxic int"),
        "benchmark": spark.createDataFrame(
            benchmark_items, "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{output_dir}/{name}.parquet")
    return str(output_dir)


def test_pii_spans_and_language_model_scores_match_documented_format(spark, tmp_path):
    # The email address, IP address and phone number are synthetic test data.
    rows = [(1, "é 10.0.0.1 a@example.org, call 202-555-0199"), (2, None), (9, "a b")]
    source_dir = write_corpus(spark, tmp_path, rows, [], [])
    pii_row, null_text_row, _ = sorted(
        collect_rows(queries.personal_data_spans(spark, source_dir))
    )
    assert (
        pii_row[1:5] == (1, 1, 0, 0)
        and pii_row[6] == "ip:2:10,email:11:24,local_phone:31:43"
    )
    assert pii_row[5] == spark.sql("SELECT sha2('ip:2:10,email:11:24', 256)").first()[0]
    assert null_text_row[1:5] == (0, 0, 0, 0) and null_text_row[6] == ""
    scored_rows = sorted(queries.language_model_scores(spark, source_dir).collect())
    assert [row.n_tokens for row in scored_rows] == [
        len(split_on_whitespace(text)) + 1 for _, text in rows
    ]
    assert scored_rows[0].train_tokens == sum(
        row.n_tokens for row in scored_rows if not row.held_out
    )


def test_each_stage_drops_or_updates_only_expected_documents(spark, tmp_path):
    labelled_rows = list(generate_labelled_texts(250))
    item_text = generate_text("item", 30)
    texts = {doc_id: text for doc_id, text, _ in labelled_rows}
    # The email address is synthetic test data.
    texts |= {
        300: generate_text(300, 200),
        301: generate_text(300, 199),
        302: generate_text(300, 200),
        303: None,
        304: "",
    }
    texts |= {
        305: f"{generate_text(305, 80)} {item_text}",
        306: item_text,
        307: "write to a@example.org",
    }
    labels = [(doc_id, toxic) for doc_id, _, toxic in labelled_rows]
    source_dir = write_corpus(spark, tmp_path, texts.items(), labels, [(1, item_text)])
    expected_changes = {
        "toxicity": ([doc_id for doc_id, _, toxic in labelled_rows if toxic], {}),
        "near_duplicates": ([301, 302], {}),
        "decontamination": ([306], {305: f"{generate_text(305, 80)} […]"}),
        "personal_data": ([], {307: "write to [EMAIL]"}),
        "mixing": ([], {}),
    }
    docs = queries.read_table(spark, source_dir, "documents")
    assert [name for name, _ in corpus_pipeline.STAGES] == list(expected_changes)
    for name, stage in corpus_pipeline.STAGES:
        dropped_ids, updated_texts = expected_changes[name]
        texts = {
            doc_id: text
            for doc_id, text in (texts | updated_texts).items()
            if doc_id not in dropped_ids
        }
        docs = materialize(stage(spark, docs, source_dir))
        expected = [
            (doc_id, text, None, "web", len(text or ""), "extra")
            for doc_id, text in texts.items()
        ]
        assert_same_rows(
            collect_rows(docs.drop("copy") if name == "mixing" else docs), expected
        )


def test_pipeline_runs_on_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, [], [], [])
    ).isEmpty()
