"""Test the generic operators against brute-force reference results."""

import random
from collections import Counter
from decimal import Decimal
from itertools import accumulate, combinations, pairwise
from unittest import mock

import pytest
from pyspark.sql import functions as F

from basketbook import TailPolicy
from basketbook.operators import cooccurrence, fulfilment, graph, joins, ordered, series
from tests.support import assert_same_rows, parse_date, collect_rows, settings

NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
# Disable broadcasts and lower the thresholds so a small table triggers skew join handling.
AGGRESSIVE_SKEW_JOIN_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}


def test_running_sums_and_lag_values_span_partitions(spark):
    rng = random.Random(0)
    rows = [
        (
            rng.choice([1, 1, 1, None, rng.randrange(40)]),
            step,
            rng.choice([None, -2, 5]),
        )
        for step in range(600)
    ]
    expected = []
    for group in {row[0] for row in rows}:
        group_rows = [row for row in reversed(rows) if row[0] == group]
        sums = accumulate(value or 0 for _, _, value in group_rows)
        lag_values = [None] + [value for _, _, value in group_rows]
        expected += [
            (*row, total, lag) for row, total, lag in zip(group_rows, sums, lag_values)
        ]
    with settings(spark, NO_COALESCE_SETTINGS):
        result = ordered.with_window_columns(
            spark.createDataFrame(rows, "account bigint, step bigint, value bigint"),
            [F.desc("step")],
            ["account"],
            sums={"total": F.coalesce("value", F.lit(0))},
            previous={"before": "value"},
        )
        assert_same_rows(collect_rows(result), expected)


def test_many_small_groups_carry_over_one_row_per_partition(spark):
    df = spark.range(3_000).withColumn("account", F.floor(F.col("id") / 3))
    carries_patch = mock.patch.object(ordered, "_carries", wraps=ordered._carries)
    with settings(spark, NO_COALESCE_SETTINGS), carries_patch as carries_spy:
        result = ordered.with_row_number(df, "number", [F.asc("id")], ["account"])
        assert result.filter("number != id % 3 + 1").isEmpty()
    assert carries_spy.call_args.args[0].count() == 8


def test_hourly_gap_fill_skips_idle_hours(spark):
    df = spark.createDataFrame(
        [(0, 1), (400, 0), (70_000_000, 0)], ["hour", "closing_level"]
    )
    df = df.withColumns(dict.fromkeys(["later_starts", "later_net", "peak"], F.lit(1)))
    filled_hours = [row.hour for row in fulfilment._fill_hourly_gaps(df).collect()]
    assert filled_hours == [*range(401), 70_000_000]


def test_row_numbering_distributes_duplicates_across_tasks(spark):
    duplicates_df = spark.range(8_000, numPartitions=8).select(
        F.lit(1).alias("account")
    )
    with settings(spark, NO_COALESCE_SETTINGS):
        result = ordered.with_row_number(
            duplicates_df, "number", [F.asc("account")], ["account"]
        )
        assert sorted(row.number for row in result.collect()) == list(range(1, 8_001))
    assert (
        max(spark.read.parquet(path).count() for path in result.inputFiles()) <= 4_000
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize(
    ("join", "key"), [(joins.lookup, "key"), (joins.lookup_group, ["key"])]
)
def test_lookup_splits_skewed_join_key(spark, join, key, how):
    skewed_key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    df = spark.range(90_000, numPartitions=8).select(
        skewed_key.alias("key"), F.xxhash64("id")
    )
    with settings(spark, AGGRESSIVE_SKEW_JOIN_SETTINGS):
        joined_df = join(df, df.groupBy("key").count().filter("count > 1"), key, how)
        row_count = len(joined_df.collect())
    assert row_count == {"left": 90_000, "left_anti": 60_000}.get(how, 30_000)
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


def test_connected_components_of_chain_star_and_ring(spark):
    nodes = random.Random(0).sample(range(-500, 500), 300)
    chain = nodes[:200]
    star = nodes[200:280]
    ring = nodes[280:]
    edges = [
        *pairwise(chain),
        *((star[0], node) for node in star),
        *pairwise(ring + ring),
    ]
    roots_df = graph.component_roots(
        spark.createDataFrame(edges, "a bigint, b bigint"), "a", "b"
    )
    expected = [
        (n, min(group))
        for group in (chain, star, ring)
        for n in group
        if n != min(group)
    ]
    assert_same_rows(collect_rows(roots_df), expected)


def test_finds_frequent_itemsets_of_every_size(spark):
    rng = random.Random(0)
    baskets = [sorted(rng.sample(range(-2, 14), rng.randint(1, 7))) for _ in range(200)]
    baskets += [[-1, 2, 3, 9, 10, 11]] * 6
    counts = Counter(
        ",".join(map(str, subset))
        for basket in baskets
        for size in range(2, 8)
        for subset in combinations(basket, size)
    )
    baskets_df = spark.createDataFrame(
        [(basket,) for basket in baskets], "items array<bigint>"
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        actual = collect_rows(
            cooccurrence.find_frequent_itemsets(baskets_df.coalesce(2), min_orders=6)
        )
    assert_same_rows(
        actual, [(itemset, count) for itemset, count in counts.items() if count >= 6]
    )


def test_share_that_rounds_up_to_threshold_is_not_collapsed(spark):
    revenue = [("a", 495), ("b", 494), ("c", 99_011)]
    shares_df = series.with_share_of_total(
        spark.createDataFrame(revenue, ["name", "revenue"]), "revenue"
    )
    collapsed_df = series.collapse_long_tail(
        shares_df, "name", "revenue", TailPolicy(label="rest")
    )
    assert {row.name: row.share for row in collapsed_df.collect()} == {
        "a": Decimal("0.50"),
        "rest": Decimal("0.49"),
        "c": Decimal("99.01"),
    }


def test_gaps_in_a_series_are_filled(spark):
    weekly_df = spark.createDataFrame(
        [(parse_date("08-22"), 2), (parse_date("08-01"), 1)], "week date, value bigint"
    )
    assert sorted(collect_rows(series.fill_gaps(weekly_df, "week", step=7))) == [
        (parse_date("08-01"), 1),
        (parse_date("08-08"), None),
        (parse_date("08-15"), None),
        (parse_date("08-22"), 2),
    ]


def test_lookups_preserve_column_that_collides_with_temp_column(spark):
    df = spark.createDataFrame([(1, "mine")], "key long, _KEY_looked_up string")
    lookup_df = spark.createDataFrame([(1, "found")], "key long, value string")
    assert collect_rows(joins.lookup(df, lookup_df, "key")) == [(1, "mine", "found")]
    assert collect_rows(joins.lookup_group(df, lookup_df, ["key"])) == [
        (1, "mine", "found")
    ]
