"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations
from unittest import mock

import pytest

from basketbook.llm import jaccard
from basketbook.llm.shingles import JaccardSimilarity
from tests.llm.support import (
    LARGE_SCALE_SETTINGS,
    DOCUMENT_SCHEMA,
    generate_text,
    split_on_whitespace,
    with_extra_columns,
)
from tests.support import assert_same_rows, collect_rows, settings


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words) + 1)
        new_words = generate_text(rng.random(), rng.randint(0, 2)).split()
        words[pos : pos + rng.randint(0, 2)] = new_words
    return " ".join(words)


def corpus():
    """Generate borderline near-duplicate clusters and chains, shared passages, and edge cases."""
    rng = random.Random(0)
    passage = generate_text("passage", 60)
    texts = []
    for seed, (num_words, num_copies) in enumerate(
        [(8, 10), (40, 30), (150, 90), (400, 40), (3000, 3)]
    ):
        variants = [generate_text(seed, num_words)]
        for _ in range(num_copies):
            base_text = rng.choice([variants[0], variants[-1], rng.choice(variants)])
            variants.append(
                apply_random_edits(rng, base_text, rng.randint(0, 1 + num_words // 30))
            )
        texts += variants
    texts += [f"{passage} {generate_text(f'own {n}', n)}" for n in range(30)]
    texts += [None, None, "", " \n", "One", "one ", "one two", "two one", "É", "é"]
    texts += ["a " * 9, "a " * 5]
    rng.shuffle(texts)
    return list(enumerate(texts, start=-20))


def get_shingles(text, size):
    words = split_on_whitespace(text)
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def brute_force(rows, similarity):
    shingles = {doc_id: get_shingles(text, similarity.words) for doc_id, text in rows}
    threshold = Fraction(str(similarity.least))
    pairs = (
        (a, b, len(shingles[a] & shingles[b])) for a, b in combinations(shingles, 2)
    )
    pairs = (
        (a, b, overlap, len(shingles[a]) + len(shingles[b]) - overlap)
        for a, b, overlap in pairs
        if overlap
    )
    return shingles, [pair for pair in pairs if pair[2] >= threshold * pair[3]]


@pytest.mark.parametrize(
    ("similarity", "pack_shingles"),
    [
        (JaccardSimilarity(4, 0.85), 2_000),
        (JaccardSimilarity(5, 0.8), 1 << 20),
        (JaccardSimilarity(2, 0.9), 600),
    ],
)
def test_components_match_brute_force(spark, similarity, pack_shingles):
    rows = corpus()
    shingles, edges = brute_force(rows, similarity)
    components = {doc_id: {doc_id} for doc_id in shingles}
    for left_id, right_id, *_ in edges:
        merged = components[left_id] | components[right_id]
        components |= dict.fromkeys(merged, merged)
    with settings(spark, LARGE_SCALE_SETTINGS):
        docs = spark.createDataFrame(rows, DOCUMENT_SCHEMA)
        actual = collect_rows(
            jaccard.cluster_near_duplicates(docs, similarity, pack_shingles)
        )
    first_id_by_text = {text or "": doc_id for doc_id, text in reversed(rows)}
    cluster_rows = [
        (doc_id, len(shingles[doc_id]), min(members), len(members))
        for doc_id, members in components.items()
    ]
    assert_same_rows(
        actual,
        [
            (*row, first_id_by_text[text or ""])
            for row, (_, text) in zip(cluster_rows, rows)
        ],
    )


@pytest.mark.parametrize(
    "similarity",
    [JaccardSimilarity(4, 0.85), JaccardSimilarity(3, 0.5), JaccardSimilarity(1, 1)],
)
def test_pairs_match_brute_force(spark, similarity):
    first_id_by_text = {text: doc_id for doc_id, text in reversed(corpus())}
    _, expected = brute_force(
        sorted((doc_id, text) for text, doc_id in first_id_by_text.items()), similarity
    )
    pairs_df = jaccard.find_similar_pairs(
        spark.createDataFrame(corpus(), DOCUMENT_SCHEMA), similarity, 3_000
    )
    assert_same_rows(collect_rows(pairs_df), expected)


@pytest.fixture
def seatings():
    """Capture one DataFrame per join pass, with a row for each text-to-task assignment."""
    assign_tasks = jaccard._in_shifts
    captured_dfs = []

    def capture_assignments(assignments_df, volume):
        captured_dfs.append(assign_tasks(assignments_df, volume))
        return captured_dfs[-1]

    with mock.patch.object(jaccard, "_in_shifts", capture_assignments):
        yield captured_dfs


def test_splits_skewed_block_across_tasks_without_missing_or_duplicate_pairs(
    spark, seatings
):
    text = generate_text(0, 300)
    similarity = JaccardSimilarity()
    rows = [(doc_id, f"{text} {doc_id}") for doc_id in range(120)]
    pairs_df = jaccard.find_similar_pairs(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA), similarity, 1_000
    )
    assert_same_rows(collect_rows(pairs_df), brute_force(rows, similarity)[1])
    task_counts_df = seatings[0].groupBy("family", "pack", "shift").count()
    assert max(task["count"] for task in task_counts_df.collect()) < len(rows) / 2


def test_deduplication_uses_inclusive_threshold_and_keeps_one_row_per_cluster(spark):
    words = [f"w{i}" for i in range(24)]
    full_text, at_threshold, below_threshold = (
        " ".join(part) for part in (words, words[:20], words[5:])
    )
    retained_rows = [
        (1, at_threshold),
        (2, below_threshold),
        (4, None),
        (4, None),
        (5, ""),
        (6, "same"),
    ]
    retained_rows += [(6, "other"), (None, "no id")]
    duplicate_rows = [
        (3, full_text),
        (1, at_threshold),
        (None, full_text),
        (7, "SAME"),
        (None, "no id"),
    ]
    docs = with_extra_columns(
        spark.createDataFrame(duplicate_rows + retained_rows, DOCUMENT_SCHEMA),
        "digest",
        "word",
    )
    deduplicated_df = jaccard.drop_near_duplicates(docs)
    assert_same_rows(
        collect_rows(deduplicated_df),
        [(*row, "digest", "word") for row in retained_rows],
    )


def test_large_near_duplicate_cluster_needs_about_one_edge_per_text(spark):
    text = generate_text(0, 400)
    docs = spark.range(1_500).selectExpr(
        "id AS doc_id", f"concat('{text} ', id) AS text"
    )
    with mock.patch.object(
        jaccard, "component_roots", wraps=jaccard.component_roots
    ) as roots_spy:
        clusters_df = jaccard.cluster_near_duplicates(docs, pack_shingles=20_000)
    assert collect_rows(clusters_df.groupBy("component_id").count()) == [(0, 1_500)]
    assert roots_spy.call_args.args[0].count() < 1_600


def make_text_variant(positions, variant_id):
    return " ".join(
        f"{variant_id}x{pos}" if pos in positions else f"w{pos}" for pos in range(200)
    )


def test_replication_is_bounded_for_near_duplicates_without_an_original(
    spark, seatings
):
    rng = random.Random(0)
    rows = [
        (doc_id, make_text_variant(rng.sample(range(200), 2), doc_id))
        for doc_id in range(3_000)
    ]
    clusters_df = jaccard.cluster_near_duplicates(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA), pack_shingles=3_000
    )
    assert collect_rows(clusters_df.groupBy("component_id").count()) == [(0, 3_000)]
    assert sum(assignments_df.count() for assignments_df in seatings) < 3 * len(rows)


def test_replication_is_bounded_for_versions_in_separate_clusters(spark, seatings):
    versions = [make_text_variant(range(20, 200, 30), version) for version in range(3)]
    rows = [(doc_id, f"{versions[doc_id % 3]} {doc_id}") for doc_id in range(900)]
    clusters_df = jaccard.cluster_near_duplicates(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA), pack_shingles=5_000
    )
    assert sorted(collect_rows(clusters_df.groupBy("component_id").count())) == [
        (n, 300) for n in range(3)
    ]
    assert sum(assignments_df.count() for assignments_df in seatings) < 3 * len(rows)


def test_shared_passage_below_threshold_skips_cross_block_comparison(spark):
    passage = " ".join(f"w{i}" for i in range(204))
    # All texts share 200 shingles, so a pair matches if its suffixes total at most 50 words.
    suffix_lengths = [20, 30] + [31 + i % 4 for i in range(400)]
    rows = [
        (
            doc_id,
            " ".join([passage, *(f"own{doc_id}x{i}" for i in range(suffix_length))]),
        )
        for doc_id, suffix_length in enumerate(suffix_lengths)
    ]
    docs = spark.createDataFrame(rows, DOCUMENT_SCHEMA)
    original_run = jaccard._SimilarityJoin.run
    with mock.patch.object(
        jaccard._SimilarityJoin, "run", autospec=True, side_effect=original_run
    ) as run_spy:
        clusters_df = jaccard.cluster_near_duplicates(docs, pack_shingles=5_000)
    assert sorted(
        collect_rows(clusters_df.filter("component_size > 1").select("doc_id"))
    ) == [(0,), (1,)]
    assert run_spy.call_args.args[0].members.filter("packs > 1").count() == len(rows)
    assert run_spy.call_count == 1


def test_deduplication_handles_empty_input(spark):
    assert jaccard.drop_near_duplicates(
        spark.createDataFrame([], DOCUMENT_SCHEMA)
    ).isEmpty()
