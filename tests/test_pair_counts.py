"""Test that pair counting uses bounded memory and gives the same counts for any chunk size."""

import random
import tracemalloc
from collections import Counter
from itertools import combinations
from unittest import mock

import pyarrow as pa

from basketbook.operators import cooccurrence
from tests.support import collect_rows


def test_peak_memory_is_bounded_for_large_baskets(spark):
    baskets_df = spark.createDataFrame([], "items array<bigint>")
    with mock.patch.object(type(baskets_df), "mapInArrow") as mock_map_in_arrow:
        cooccurrence.find_frequent_pairs(baskets_df, 1)
    count_pairs = mock_map_in_arrow.call_args.args[0]
    batch = pa.record_batch(
        {"stem": [""] * 10_000, "items": [list(range(20))] * 10_000}
    )
    tracemalloc.start()
    try:
        total_pairs = sum(
            out["orders"].to_numpy().sum() for out in count_pairs(iter([batch] * 10))
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert total_pairs == 100_000 * 190
    assert peak_bytes < 30 << 20


def test_chunked_pair_counts_match_brute_force(spark):
    rng = random.Random(0)
    baskets = [
        sorted(rng.sample(range(-3, 27), size)) for size in [1, 2, 3, 7, 30, 0] * 20
    ]
    baskets_df = spark.createDataFrame(
        [(basket,) for basket in baskets], "items array<bigint>"
    )
    with mock.patch.multiple(cooccurrence, _ITEMS_PER_BLOCK=25, _PAIRS_PER_STEP=16):
        actual = collect_rows(cooccurrence.find_frequent_pairs(baskets_df, 1))
    expected = Counter(pair for basket in baskets for pair in combinations(basket, 2))
    assert sorted(row[:3] for row in actual) == sorted(
        (*pair, n) for pair, n in expected.items()
    )
