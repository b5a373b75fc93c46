"""Tests for WARC archives: lossless round trips, deterministic output and interrupted writes."""

import gzip
import hashlib
from pathlib import Path
from unittest import mock
from urllib.parse import unquote_to_bytes

import pytest
from pyspark.errors import PythonException

from basketbook.llm import warc
from basketbook.llm.warc import (
    ArchiveLayout,
    read_archive_index,
    read_archive,
    write_archive,
)
from basketbook.sources.files import Folder
from tests.llm.support import generate_text, with_extra_columns
from tests.support import Interruption, assert_same_rows, collect_rows

PAGE_SCHEMA = "page_id long, url string, html string"
SMALL_FILE_LAYOUT = ArchiveLayout(shard_bytes=150_000, file_bytes=6_000)
AT_THE_LIMIT = "é" * 500
BELOW_THE_LIMIT = "x" * 999
ROWS = [
    *(
        (n, f"https://example.org/{n * 7 % 90}", generate_text(n, 300))
        for n in range(10, 100)
    ),
    (1, "https://example.org/a", AT_THE_LIMIT),
    (3, None, AT_THE_LIMIT),
    (3, None, AT_THE_LIMIT),
    (None, "https://example.org/b", AT_THE_LIMIT),
    (4, "", BELOW_THE_LIMIT),
    (5, "", BELOW_THE_LIMIT),
    (6, "https://example.org/c", None),
    # The URL and payload deliberately mimic WARC syntax.
    (7, "https://example.org/ö\r\nWARC-Type: revisit", "\r\n\r\nWARC/1.1\r\n\0"),
    (8, "https://example.org/long", generate_text(8, 40_000)),
]


def read_archives(archive_dir):
    return {
        path.name: path.read_bytes()
        for path in sorted(Path(archive_dir).glob("*.warc.gz"))
    }


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = str(tmp_path_factory.mktemp("warc") / "an archive")
    pages_df = with_extra_columns(
        spark.createDataFrame(ROWS, PAGE_SCHEMA), "payload", "key", "shard"
    )
    return (
        archive_dir,
        write_archive(pages_df, archive_dir, SMALL_FILE_LAYOUT).collect(),
    )


def test_round_trip_preserves_all_pages(spark, archive):
    archive_dir, _ = archive
    records = read_archive(spark, archive_dir).collect()
    payloads = {record.record_id: record.payload for record in records}
    assert len(payloads) == len(ROWS)
    assert_same_rows(
        [(r.page_id, bytes(payloads[r.original_id or r.record_id])) for r in records],
        [(page_id, (html or "").encode()) for page_id, _, html in ROWS],
    )
    revisits_df = (
        read_archive_index(spark, archive_dir)
        .filter("record_type = 'revisit'")
        .drop("url")
    )
    digest = hashlib.sha1(AT_THE_LIMIT.encode()).hexdigest()
    assert_same_rows(
        collect_rows(revisits_df),
        [(n, 1000, digest, "revisit", 3) for n in (1, 3, None)],
    )


def test_files_are_sorted_rolled_by_size_and_listed_in_manifest(archive):
    archive_dir, manifest = archive
    files = read_archives(archive_dir)
    assert {entry.file: (entry.bytes, entry.sha256) for entry in manifest} == {
        name: (len(content), hashlib.sha256(content).hexdigest())
        for name, content in files.items()
    }
    assert len({name[:11] for name in files}) > 2
    assert all(
        entry.bytes <= SMALL_FILE_LAYOUT.file_bytes or entry.records == 1
        for entry in manifest
    )
    lines = gzip.decompress(b"".join(files.values())).split(b"\r\n")
    urls = [line for line in lines if line.startswith(b"WARC-Target-URI: https")]
    assert urls == sorted(urls, key=unquote_to_bytes) and len(urls) == 95


def test_interrupted_write_is_not_committed_and_retry_is_byte_identical(
    spark, archive, target
):
    pages_df = spark.createDataFrame(ROWS[::-1], PAGE_SCHEMA).repartition(3)
    with mock.patch.object(Folder, "rename", side_effect=Interruption), pytest.raises(
        Interruption
    ):
        write_archive(pages_df, target, SMALL_FILE_LAYOUT)
    assert not Path(target, "manifest").exists()
    write_archive(pages_df, target, SMALL_FILE_LAYOUT)
    assert read_archives(target) == read_archives(archive[0]) and not list(
        Path(target).glob("*.open")
    )
    with pytest.raises(FileExistsError):
        write_archive(pages_df, target)


def test_failed_task_removes_temp_file(tmp_path):
    with pytest.raises(Interruption), warc._ArchiveFile(
        tmp_path.as_uri(), "pages", SMALL_FILE_LAYOUT
    ):
        assert len(list(tmp_path.iterdir())) == 1
        raise Interruption
    assert not list(tmp_path.iterdir())


def test_read_raises_on_corrupt_payload(spark, target):
    write_archive(spark.createDataFrame([(1, "u", "price: 10")], PAGE_SCHEMA), target)
    (path,) = Path(target).glob("*.warc.gz")
    # Deliberately corrupt the payload.
    path.write_bytes(
        gzip.compress(gzip.decompress(path.read_bytes()).replace(b"e: 10", b"e: 99"))
    )
    with pytest.raises(PythonException, match="DamagedArchive"):
        read_archive(spark, target).collect()


def test_empty_input_writes_empty_archive(spark, target):
    assert write_archive(spark.createDataFrame([], PAGE_SCHEMA), target).isEmpty()
    assert read_archive_index(spark, target).isEmpty()
