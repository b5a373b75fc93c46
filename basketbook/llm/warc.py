"""A deterministic, sharded writer and a reader for web archives (WARC).

The same pages and layout produce byte-identical files, regardless of input partitioning.
A task writes each file under a temporary name and then renames it to one that includes its
digest, so retried or speculative tasks are idempotent. The archive is committed once its
manifest has been renamed into place, and readers open only the files listed there.

Tasks stream the files through Arrow's file systems, which support local mounts, HDFS, S3 and GCS.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import suppress
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from basketbook.llm.expressions import coalesce_empty
from basketbook.llm.ranges import KeyRanges, id_sort_key
from basketbook.llm.warc_records import (
    Capture,
    DamagedArchive,
    encode_warcinfo,
    encode_page_record,
    read_page_records,
)
from basketbook.operators.joins import lookup_group
from basketbook.sources.files import Folder
from basketbook.sources.workspace import materialize

_MANIFEST_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "records": pa.int64(),
        "bytes": pa.int64(),
        "sha256": pa.string(),
    }
)
_RECORDS_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "original_id": pa.string(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)
_HEADER_BYTES = 512
_BATCH_BYTES = 4 << 20
_BATCH_ROWS = 64
_URL_SORT_KEY_CHARS = 200


@dataclass(frozen=True)
class ArchiveLayout:
    """Settings for distributing pages across archive files.

    Each task writes a shard of about `shard_bytes` uncompressed, and rolls over to a new file
    before exceeding `file_bytes` compressed; a single oversized record gets its own file.
    Identical payloads of at least `revisit_bytes` are deduplicated. All records are dated `date`.
    """

    shard_bytes: int = 32 << 20
    file_bytes: int = 1_000_000_000
    revisit_bytes: int = 1000
    compression_level: int = 3
    date: str = "1970-01-01T00:00:00Z"


def write_archive(
    pages: DataFrame, location: str, layout: ArchiveLayout = ArchiveLayout()
) -> DataFrame:
    """Write a record for each row (`page_id`, `url`, `html`), and return the manifest.

    Records are sorted by the first 200 characters of the URL, then by id, across all files. The
    payload is the HTML in UTF-8, empty for null. Among identical payloads that are large enough,
    the highest id (then URL) is the response and all other rows, including its duplicates, are
    revisits. A missing URL becomes `about:blank`, and null ids sort first. Empty input produces
    no archive files.

    A committed archive is never overwritten. To retry an interrupted write, use the same location.
    """
    spark = pages.sparkSession
    folder = Folder(spark, location)
    if "manifest" in folder.names():
        raise FileExistsError(f"{location} already holds an archive")
    records = pages.select(
        F.col("page_id").cast("long"),
        "url",
        coalesce_empty("html").cast("binary").alias("payload"),
    ).withColumn("digest", F.sha1("payload"))
    captures = materialize(
        records.withColumn("size", F.length("payload")).drop("payload")
    )

    url_prefix = F.substring(coalesce_empty("url"), 1, _URL_SORT_KEY_CHARS)
    key = F.concat_ws("\0", url_prefix, id_sort_key("page_id"), "digest")
    shards = KeyRanges.balanced(
        captures, key, F.col("size") + _HEADER_BYTES, layout.shard_bytes
    )
    # Each revisit marker row sorts just before its page, so payloads are shuffled only once.
    sorted_records = (
        records.unionByName(_find_revisits(captures, layout), allowMissingColumns=True)
        .withColumn("key", key)
        .withColumn("shard", shards.number_of(F.col("key")))
        .repartitionById(len(shards), "shard")
        .sortWithinPartitions("key", "url", F.isnull("original"))
        .drop("key")
    )
    uri = folder.uri
    temp_name = f"_manifest-{uuid.uuid4().hex}"
    manifest = sorted_records.mapInArrow(
        lambda batches: _write_shards(batches, uri, layout),
        from_arrow_schema(_MANIFEST_SCHEMA),
    )
    manifest.write.json(f"{location}/{temp_name}")
    folder.rename(temp_name, "manifest")
    return read_manifest(spark, location)


def read_manifest(spark: SparkSession, location: str) -> DataFrame:
    """Return each `file` of an archive with its number of page `records`, `bytes` and `sha256`."""
    return spark.read.schema(from_arrow_schema(_MANIFEST_SCHEMA)).json(
        f"{location}/manifest"
    )


def read_archive(spark: SparkSession, location: str) -> DataFrame:
    """Read the page records of an archive. A revisit has an `original_id` instead of a `payload`.

    Reading fails if a record does not match its digests or a file is missing records.
    """
    uri = Folder(spark, location).uri
    manifest = read_manifest(spark, location)
    return manifest.repartition(max(manifest.count(), 1)).mapInArrow(
        lambda batches: _read_files(batches, uri), from_arrow_schema(_RECORDS_SCHEMA)
    )


def read_archive_index(spark: SparkSession, location: str) -> DataFrame:
    """Return each record's full payload size and digest, and the page a revisit `refers_to`."""
    size = F.length("payload").cast("long")
    records = materialize(
        read_archive(spark, location).withColumn("size", size).drop("payload")
    )
    responses = records.where(F.col("record_type") == "response")
    originals = responses.select(
        F.col("record_id").alias("original_id"),
        F.col("page_id").alias("refers_to"),
        "size",
    )
    revisits = records.where(F.col("record_type") == "revisit").drop("size")
    return (
        lookup_group(revisits, originals, ["original_id"])
        .unionByName(responses, allowMissingColumns=True)
        .withColumnRenamed("size", "payload_bytes")
        .select(
            "page_id",
            "payload_bytes",
            "payload_digest",
            "record_type",
            "refers_to",
            "url",
        )
    )


def _find_revisits(captures: DataFrame, layout: ArchiveLayout) -> DataFrame:
    eligible = captures.where(F.col("size") >= layout.revisit_bytes).drop("size")
    page = F.struct("page_id", "url")
    originals = eligible.groupBy("digest").agg(F.max(page).alias("original"))
    return lookup_group(eligible, originals, ["digest"]).where(
        ~page.eqNullSafe(F.col("original"))
    )


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _BATCH_ROWS):
            yield from batch.slice(start, _BATCH_ROWS).to_pylist()


def _iter_gzip_members(rows: Iterable[dict], layout: ArchiveLayout) -> Iterator[bytes]:
    for capture_key, group in groupby(rows, itemgetter("page_id", "url", "digest")):
        capture, original = Capture(*capture_key), None
        for row in group:
            if row["payload"] is None:
                original = Capture(**row["original"], digest=capture.digest)
                continue
            payload = row["payload"]
            yield encode_page_record(
                capture, payload, original, layout.date, layout.compression_level
            )
            if len(payload) >= layout.revisit_bytes:
                original = original or capture
            capture = capture._replace(repeat=capture.repeat + 1)


def _write_shards(
    batches: Iterable[pa.RecordBatch], uri: str, layout: ArchiveLayout
) -> Iterator[pa.RecordBatch]:
    for shard, rows in groupby(_rows(batches), itemgetter("shard")):
        entries = []
        members = _iter_gzip_members(rows, layout)
        member = next(members)
        while member:
            with _ArchiveFile(
                uri, f"pages-{shard:05d}-{len(entries):05d}", layout
            ) as file:
                while member and file.has_room(member):
                    file.add(member)
                    member = next(members, None)
                entries.append(file.finish())
        yield pa.RecordBatch.from_pylist(entries, _MANIFEST_SCHEMA)


class _ArchiveFile:
    """A file written under a temporary name, then renamed when finished or deleted on failure."""

    def __init__(self, uri: str, stem: str, layout: ArchiveLayout) -> None:
        self._files, self._folder = _resolve_filesystem(uri)
        self._files.create_dir(self._folder)
        self._stem, self._draft = (
            stem,
            f"{self._folder}/_{stem}-{uuid.uuid4().hex}.open",
        )
        self._stream = self._files.open_output_stream(
            self._draft, None, buffer_size=1 << 20
        )
        self._digest = hashlib.sha256()
        self.size = 0
        self.records = 0
        self._limit = layout.file_bytes
        self._write(encode_warcinfo(stem, layout.date))

    def __enter__(self) -> _ArchiveFile:
        return self

    def __exit__(self, exc_type: type[BaseException] | None, *_: object) -> None:
        if exc_type:
            with suppress(OSError):
                self._stream.close()
            with suppress(OSError):
                self._files.delete_file(self._draft)

    def has_room(self, member: bytes) -> bool:
        return not self.records or self.size + len(member) <= self._limit

    def add(self, member: bytes) -> None:
        self._write(member)
        self.records += 1

    def finish(self) -> dict:
        self._stream.close()
        sha256 = self._digest.hexdigest()
        name = f"{self._stem}-{sha256[:16]}.warc.gz"
        if self._files.get_file_info(f"{self._folder}/{name}").is_file:
            self._files.delete_file(self._draft)
        else:
            self._files.move(self._draft, f"{self._folder}/{name}")
        return {
            "file": name,
            "records": self.records,
            "bytes": self.size,
            "sha256": sha256,
        }

    def _write(self, member: bytes) -> None:
        self._stream.write(member)
        self._digest.update(member)
        self.size += len(member)


def _read_files(
    batches: Iterable[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    filesystem, folder = _resolve_filesystem(uri)
    for entry in _rows(batches):
        buffer, buffer_bytes, num_read = [], 0, 0
        with filesystem.open_input_stream(
            f"{folder}/{entry['file']}", compression=None
        ) as stream:
            for num_read, record in enumerate(read_page_records(stream), start=1):
                buffer.append(record)
                buffer_bytes += len(record["payload"] or b"") + _HEADER_BYTES
                if buffer_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, _RECORDS_SCHEMA)
                    buffer, buffer_bytes = [], 0
        if num_read != entry["records"]:
            raise DamagedArchive(
                f"{entry['file']} has {num_read} of {entry['records']} records"
            )
        yield pa.RecordBatch.from_pylist(buffer, _RECORDS_SCHEMA)
