"""Test source mixing against a reference that iteratively caps and redistributes shares."""

from collections import Counter

import pytest

from basketbook.llm.mixing import MixConfig, mix, plan_mix
from tests.llm.support import (
    LARGE_SCALE_SETTINGS,
    generate_text,
    split_on_whitespace,
    with_extra_columns,
)
from tests.support import settings

SOURCED_DOCUMENT_SCHEMA = "doc_id long, text string, source string"


def redistribute_shares(sizes, weights, most):
    capped = set()
    while True:
        remaining_budget = sum(sizes.values()) - sum(
            most * sizes[source] for source in capped
        )
        remaining_weight = sum(
            weight for source, weight in weights.items() if source not in capped
        )
        shares = {
            s: (
                most * sizes[s]
                if s in capped
                else remaining_budget * weights[s] / remaining_weight
            )
            for s in sizes
        }
        if not (
            over_cap := {
                source for source in sizes if shares[source] > most * sizes[source]
            }
        ):
            return shares
        capped |= over_cap


def test_plan_meets_source_targets_and_mix_matches_plan(spark):
    doc_counts = {"": 3, "Z": 900, "a": 200, "é": 130, "￮": 300, "😀": 150, None: 40}
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    rows = [
        (doc_id, generate_text(doc_id, 1 + doc_id % 30), source)
        for doc_id, source in enumerate(sources)
    ]
    rows += [
        (None, None, "a"),
        (-1, " \t", "a"),
        rows[500],
        (-2, "a\xa0b " * 9000, "Z"),
    ]
    docs = with_extra_columns(
        spark.createDataFrame(rows, SOURCED_DOCUMENT_SCHEMA), "rate", "size", "own"
    )
    with settings(spark, LARGE_SCALE_SETTINGS):
        plan = plan_mix(docs).collect()

    source_sizes, sampled_sizes = Counter(), Counter()
    for _, text, source in rows:
        source_sizes[source] += len(split_on_whitespace(text))
    targets = redistribute_shares(
        source_sizes, dict(zip(doc_counts, [5, 2, 1] * 3)), most=3
    )
    assert len(plan) == len(rows)
    for row in plan:
        assert row.source_size == source_sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert int(row.rate) <= row.copies <= min(int(row.rate) + 1, 3)
        sampled_sizes[row.source] += row.size * row.copies
    for source, target in targets.items():
        max_doc_size = max(row.size for row in plan if row.source == source)
        assert sampled_sizes[source] == pytest.approx(
            target, rel=0.02, abs=max_doc_size / 2
        )

    mixed_rows = mix(docs.repartition(5)).collect()
    assert {row[3:6] for row in mixed_rows} == {("rate", "size", "own")}
    assert Counter((row.doc_id, row["copy"]) for row in mixed_rows) == Counter(
        (row.doc_id, copy_index + 1) for row in plan for copy_index in range(row.copies)
    )


def test_single_draw_rounds_sampling_rate_stochastically(spark):
    source_expr = "CASE id % 4 WHEN 0 THEN 'rare' WHEN 1 THEN 'unnamed' ELSE 'common' END AS source"
    docs = spark.range(40_000).selectExpr("id AS doc_id", "'word' AS text", source_expr)
    config = MixConfig({"rare": 13, "common": 7, "absent": 50}, volume=0.5, draws=1)
    mean_copies = dict(plan_mix(docs, config).groupBy("source").avg("copies").collect())
    assert mean_copies == pytest.approx(
        {"rare": 1.3, "common": 0.35, "unnamed": 0}, abs=0.015
    )


def test_mix_is_empty_when_input_has_no_words(spark):
    docs = spark.createDataFrame(
        [(1, None, None), (2, "", "a")], SOURCED_DOCUMENT_SCHEMA
    )
    assert mix(docs).isEmpty() and plan_mix(docs.limit(0)).isEmpty()
