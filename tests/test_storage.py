"""Test stored tables, merge operations and scratch storage."""

from itertools import count
from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from basketbook.sources import workspace
from basketbook.sources.files import Folder
from basketbook.sources.merge import apply_deltas, build_id_range_filter, upsert
from basketbook.sources.stored import LOAD_COLUMN, StoredTable
from tests.support import (
    Interruption,
    assert_same_rows,
    list_data_files,
    interrupted_at_commit,
    parse_date,
    collect_rows,
)

ROWS = [(1, parse_date("08-01"), 10), (2, parse_date("08-02"), 20), (3, None, 30)]


@pytest.fixture
def frame(spark):
    return lambda rows: spark.createDataFrame(
        rows, "id bigint, date date, amount bigint"
    )


@pytest.fixture
def table(spark, target, frame):
    stored_table = StoredTable(spark, target, "date")
    stored_table.replace(frame(ROWS))
    return stored_table


def test_reader_needs_only_the_table_path(spark, target, table):
    assert_same_rows(collect_rows(StoredTable(spark, target).read()), ROWS)
    assert collect_rows(StoredTable(spark, target).read([None])) == ROWS[2:]


def test_reading_missing_table_raises(spark, target):
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, target).read()


def test_uncommitted_write_is_invisible(spark, target, table, frame):
    with interrupted_at_commit(1), pytest.raises(Interruption):
        table.replace(frame([(9, parse_date("08-01"), 90)]))
    assert_same_rows(collect_rows(StoredTable(spark, target).read()), ROWS)
    assert len(table.superseded_folders()) == 1


def test_plain_parquet_reader_sees_each_current_row_once(spark, target, table, frame):
    StoredTable(spark, target).replace(frame(ROWS[1:]))
    upsert(StoredTable(spark, target), frame([(2, parse_date("08-02"), 21)]), ["id"])
    parquet_df = spark.read.parquet(target)
    assert sorted(parquet_df.columns) == ["amount", "date", "id"]
    assert_same_rows(
        collect_rows(parquet_df.select("id", "amount")), [(2, 21), (3, 30)]
    )


@pytest.mark.parametrize("moves", range(6))
def test_recovers_from_failure_between_moves_without_duplicates(
    spark, target, table, frame, moves
):
    original_move, call_counter = Folder.move, count()

    def move_or_fail(*args):
        if next(call_counter) >= moves:
            raise Interruption
        original_move(*args)

    updated_rows = [
        (1, parse_date("08-01"), 11),
        (2, parse_date("08-03"), 21),
        (3, None, 31),
    ]
    old_files = list_data_files(target)
    with mock.patch.object(Folder, "move", move_or_fail), pytest.raises(Interruption):
        StoredTable(spark, target).replace(frame(updated_rows))
    assert list_data_files(target) <= old_files or list_data_files(target).isdisjoint(
        old_files
    )
    assert_same_rows(collect_rows(StoredTable(spark, target).read()), updated_rows)
    assert spark.read.parquet(target).count() == 3


def test_run_deletes_only_its_own_superseded_writes(spark, target, table, frame):
    new_writer = StoredTable(spark, target)
    for day in range(10, 22):
        new_writer.replace(
            frame([(1, parse_date(f"08-{day}"), day)]).coalesce(1), balanced=True
        )
    (superseded_dir,) = new_writer.superseded_folders()
    assert_same_rows(
        collect_rows(spark.read.parquet(superseded_dir).select("id", "date", "amount")),
        ROWS,
    )
    assert len(list(Path(target).rglob("part-*"))) == len(ROWS) + 1
    assert len(list(Path(target).glob("date=2022-08-[12]*"))) == 1
    assert len(list(Path(target).glob("_commits/*.json"))) < 10


def test_replace_rejects_directory_with_unmanaged_files(spark, target, frame):
    frame(ROWS).write.parquet(target)
    with pytest.raises(FileExistsError, match="not this table's"):
        StoredTable(spark, target).replace(frame([]))
    assert spark.read.parquet(target).count() == len(ROWS)


def test_conflicting_write_is_rejected(spark, target, table, frame):
    StoredTable(spark, target).replace(frame(ROWS[:1]))
    with pytest.raises(FileExistsError):
        table.replace(frame(ROWS[1:]))
    assert collect_rows(StoredTable(spark, target).read()) == ROWS[:1]


def test_replace_partitions_preserves_other_partitions(table, frame):
    untouched_dirs = table.folders([None])
    table.replace_partitions(
        frame([(4, parse_date("08-01"), 40)]),
        [parse_date("08-01"), parse_date("08-02")],
    )
    assert_same_rows(
        collect_rows(table.read()), [(4, parse_date("08-01"), 40), ROWS[2]]
    )
    assert table.folders([None]) == untouched_dirs
    with pytest.raises(ValueError, match="outside the partitions"):
        table.replace_partitions(frame(ROWS), [parse_date("08-01")])


def test_append_is_idempotent_per_load(spark, target, frame):
    log_table = StoredTable(spark, target, LOAD_COLUMN)
    for load_id in ("007", "2022-08-01", "007"):
        log_table.append(frame(ROWS[:1]), load_id)
    assert sorted(row.load for row in log_table.read().collect()) == [
        "007",
        "2022-08-01",
    ]
    assert log_table.stored_loads() == ["007", "2022-08-01"]
    assert log_table.includes("2022-08-01") and not log_table.includes("2022-08-02")


def test_upsert_moves_a_row_between_partitions(table, frame):
    untouched_dirs = table.folders([parse_date("08-02")])
    changes = [(3, parse_date("08-05"), 31), (1, None, 11), (4, None, 40)]
    upsert(table, frame(changes), ["id"])
    assert_same_rows(collect_rows(table.read()), [*changes, ROWS[1]])
    assert table.folders([parse_date("08-02")]) == untouched_dirs


def test_apply_deltas_is_idempotent_and_drops_zeroed_rows(table, frame):
    deltas_df = frame([(1, parse_date("08-01"), -10), (2, parse_date("08-02"), 5)])
    for _ in range(2):
        apply_deltas(
            table,
            deltas_df,
            ["id", "date"],
            "load",
            [parse_date("08-01"), parse_date("08-02")],
        )
    assert_same_rows(
        collect_rows(table.read()), [(2, parse_date("08-02"), 25), ROWS[2]]
    )


def test_id_range_filter_covers_ids_with_tight_bounds(spark):
    ids = [-5, *range(90_000, 100_000, 7), None]
    condition = build_id_range_filter(
        spark.createDataFrame([(n,) for n in ids], "id bigint"), "id"
    )
    matched_ids = {n for (n,) in spark.range(-10, 110_000).filter(condition).collect()}
    assert matched_ids == {-5, *range(90_000, ids[-2] + 1)}

    extremes_df = spark.createDataFrame([(-(2**63),), (0,), (2**63 - 1,)], "id bigint")
    assert extremes_df.filter(build_id_range_filter(extremes_df, "id")).count() == 3
    assert extremes_df.filter(
        build_id_range_filter(extremes_df.filter(F.lit(False)), "id")
    ).isEmpty()


def test_scope_removes_only_its_own_scratch_tables(spark):
    def get_first_input_file(df):
        return Path(urlparse(df.inputFiles()[0]).path)

    unscoped_file = get_first_input_file(workspace.materialize(spark.range(3)))
    with workspace.scratch_scope():
        scoped_file = get_first_input_file(workspace.materialize(spark.range(3)))
        assert scoped_file.is_relative_to(
            urlparse(workspace.get_shared_folder(spark)).path
        )
    assert unscoped_file.exists() and not scoped_file.exists()


def test_cluster_requires_a_configured_shared_folder():
    mock_spark = mock.Mock()
    mock_spark.sparkContext.master = "yarn"
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    mock_spark.conf.get.return_value = "hdfs:///shared/"
    assert workspace.get_shared_folder(mock_spark) == "hdfs:///shared/basketbook"
    mock_spark.conf.get.return_value = None
    with pytest.raises(RuntimeError, match=workspace.SHARED_FOLDER_SETTING):
        workspace.get_shared_folder(mock_spark)
