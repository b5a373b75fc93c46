"""Output tables with atomic commits, stored as plain files that any tool can read.

Spark's overwrite mode deletes a table before rewriting it, so an interrupted job loses the data,
and a job cannot overwrite a table that it reads. Here each write is staged in a hidden directory
and committed by creating a small commit file. The replaced files are then moved out and the staged
files moved in. If a run is interrupted during these moves, they are completed the next time the
table is opened.

    <table>/[<partition column>=<value>/]part-*     current data files only
    <table>/_commits/<version>.json
    <table>/_staged/<write_id>/                     writes not yet moved into place
    <table>/_superseded/<write_id>/                 files from earlier runs replaced by a write

A run deletes the obsolete data and commit files that it created itself, so streaming tables do not
accumulate files with each micro-batch. Files from earlier runs are archived and never deleted.
Loads are applied in lexicographic order of their IDs, so the last ID is a high-water mark. A table
supports only one writer at a time.
"""

from __future__ import annotations

import logging
import posixpath
import uuid
from collections.abc import Iterable
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from basketbook.sources.files import Folder
from basketbook.sources.workspace import resolve_target_folder

_log = logging.getLogger(__name__)

LOAD_COLUMN = "load"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_STAGED, _SUPERSEDED = "_staged", "_superseded"
_RETAINED_COMMITS = 8

# Reader and writer options that make strings round-trip unchanged in each format.
FORMAT_OPTIONS: dict[str, dict[str, str]] = {
    "parquet": {},
    "orc": {},
    "json": {},
    "csv": {
        "header": "true",
        "multiLine": "true",
        "escape": '"',
        "nullValue": r"\N",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}


@dataclass(frozen=True)
class _Commit:
    number: int = 0
    file_format: str = "parquet"
    partition_by: str | None = None
    schema: dict | None = None
    # Non-empty partition directories; "" represents an unpartitioned table.
    partitions: list[str] = field(default_factory=list)
    last_load: str | None = None
    # The ID of the staged write, and the files that it replaces.
    write: str = ""
    leaving: list[str] = field(default_factory=list)


class StoredTable:
    """A table at `location`, optionally partitioned by one date, numeric or simple string column.

    An instance sees the table version at the time it was opened, plus its own writes. The commit
    log stores the partition column and format, so readers need only the location. As with any
    file-based table, a DataFrame must be consumed before its underlying files are replaced.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        partition_by: str | None = None,
        file_format: str | None = None,
    ) -> None:
        self.spark = spark
        self.location = location
        self._folder = Folder(spark, location)
        self._commits = Folder(spark, f"{location}/_commits")
        commits = self._commits.names()
        self._current = (
            _Commit(**self._commits.read_json(commits[-1])) if commits else _Commit()
        )
        self.partition_by = partition_by or self._current.partition_by
        self.file_format = file_format or self._current.file_format
        if self.file_format not in FORMAT_OPTIONS:
            raise ValueError(f"the format must be one of {', '.join(FORMAT_OPTIONS)}")
        self._own: set[str] = set()
        if self.exists and self._folder.has(f"{_STAGED}/{self._current.write}"):
            self._settle()

    @property
    def exists(self) -> bool:
        """Whether any write has been committed."""
        return self._current.number > 0

    @property
    def last_load(self) -> str | None:
        """The ID of the latest load applied to the table."""
        return self._current.last_load

    def includes(self, load_id: str) -> bool:
        """Return whether the load has already been applied."""
        return self.last_load is not None and load_id <= self.last_load

    def stored_loads(self) -> list[str]:
        """List non-empty loads by ID, oldest first, for a table partitioned by `LOAD_COLUMN`."""
        return sorted(
            name.removeprefix(f"{LOAD_COLUMN}=") for name in self._current.partitions
        )

    def folders(self, partitions: Iterable | None = None) -> list[str]:
        """List the current data directories, optionally limited to the given partitions."""
        current_dirs = self._current.partitions
        requested_dirs = (
            current_dirs if partitions is None else self._folder_names(partitions)
        )
        return [
            f"{self.location}/{name}" for name in current_dirs if name in requested_dirs
        ]

    def superseded_folders(self) -> list[str]:
        """List staged and superseded directories that a retention job can delete between runs."""
        return [
            f"{self.location}/{hidden_dir}/{write_id}"
            for hidden_dir in (_STAGED, _SUPERSEDED)
            for write_id in self._folder.names(hidden_dir)
        ]

    def read(self, partitions: Iterable | None = None) -> DataFrame:
        """Read the table, optionally limited to the given partition values."""
        if not self.exists:
            raise FileNotFoundError(f"no table has been written to {self.location}")
        schema = StructType.fromJson(self._current.schema)
        file_format = self._current.file_format
        reader = self.spark.read.format(file_format).options(
            **FORMAT_OPTIONS[file_format]
        )
        paths = self.folders(partitions)
        if paths and self._current.partition_by:
            reader = reader.option("basePath", self.location)
        return reader.schema(schema).load(paths).select(*schema.names)

    def read_or_empty(self, schema: str) -> DataFrame:
        """Read the table if it exists; otherwise return an empty DataFrame with the DDL schema."""
        return (
            self.read()
            if self.exists
            else self.spark.createDataFrame([], schema).limit(0)
        )

    def replace(
        self, df: DataFrame, load_id: str | None = None, balanced: bool = False
    ) -> None:
        """Overwrite the table with `df`, recording `load_id` as applied if given.

        Set `balanced` to skip rebalancing if `df` is already clustered by the partition column.
        """
        self._commit(df, self._stage(df, balanced), None, load_id)

    def replace_partitions(
        self,
        df: DataFrame,
        partitions: Iterable,
        load_id: str | None = None,
        balanced: bool = False,
    ) -> None:
        """Overwrite the given partitions with `df`, leaving all other partitions untouched.

        A listed partition with no rows in `df` is truncated.
        """
        target_dirs = self._folder_names(partitions)
        write_id = self._stage(df, balanced) if target_dirs else self._new_write()
        self._commit(df, write_id, target_dirs, load_id)

    def append(self, df: DataFrame, load_id: str) -> None:
        """Append `df` to a table partitioned by `LOAD_COLUMN`, skipping already applied loads."""
        if not self.includes(load_id):
            load_df = df.withColumn(LOAD_COLUMN, F.lit(load_id))
            self.replace_partitions(load_df, [load_id], load_id, balanced=True)

    def _folder_names(self, partitions: Iterable) -> set[str]:
        values = (_NULL_PARTITION if value is None else value for value in partitions)
        return {f"{self.partition_by}={value}" for value in values}

    def _new_write(self) -> str:
        if not self.exists and self._folder.names():
            raise FileExistsError(
                f"{self.location} holds files that are not this table's"
            )
        write_id = f"{self._current.number + 1}-{uuid.uuid4().hex}"
        self._own.add(f"{_STAGED}/{write_id}")
        return write_id

    def _stage(self, df: DataFrame, balanced: bool) -> str:
        write_id = self._new_write()
        if self.partition_by and not balanced:
            # Rebalancing avoids small files but still splits partitions too large for one task.
            df = df.hint("rebalance", self.partition_by)
        path = f"{self.location}/{_STAGED}/{write_id}"
        options = FORMAT_OPTIONS[self.file_format]
        df.write.save(path, self.file_format, partitionBy=self.partition_by, **options)
        return write_id

    def _commit(
        self,
        df: DataFrame,
        write_id: str,
        target_dirs: set[str] | None,
        load_id: str | None,
    ) -> None:
        """Commit a staged write, replacing the `target_dirs` partitions, or all data if None."""
        new_files = self._folder.files(f"{_STAGED}/{write_id}")
        written_dirs = {posixpath.dirname(path) for path in new_files}
        if target_dirs is None:
            unchanged_dirs, old_files = set(), self._folder.files()
        elif unexpected_dirs := written_dirs - target_dirs:
            raise ValueError(
                f"rows lie outside the partitions to replace: {sorted(unexpected_dirs)}"
            )
        else:
            unchanged_dirs = set(self._current.partitions) - target_dirs
            old_files = [
                f"{name}/{path}"
                for name in target_dirs
                for path in self._folder.files(name)
            ]

        commit = _Commit(
            self._current.number + 1,
            self.file_format,
            self.partition_by,
            df.schema.jsonValue(),
            sorted(unchanged_dirs | written_dirs),
            load_id or self.last_load,
            write_id,
            old_files,
        )
        commit_file = _commit_file_name(commit.number)
        if any(name >= commit_file for name in self._commits.names()):
            raise FileExistsError(f"{self.location} was written by another run")
        self._commits.create_json(commit_file, asdict(commit))
        self._current = commit
        self._own |= {
            f"_commits/{commit_file}",
            *new_files,
            *written_dirs - {"", *self._folder.names()},
        }
        self._settle()
        empty_dirs = {posixpath.dirname(path) for path in old_files} - written_dirs
        expired_commit_path = (
            f"_commits/{_commit_file_name(commit.number - _RETAINED_COMMITS)}"
        )
        for path in self._own & {expired_commit_path, *empty_dirs}:
            self._retire(path)
        _log.info(
            "%s is at version %d (last load: %s)", self.location, commit.number, load_id
        )

    def _settle(self) -> None:
        """Apply the latest commit's file moves. Idempotent, because file names are unique."""
        staging_dir = f"{_STAGED}/{self._current.write}"
        for path in self._current.leaving:
            self._retire(path)
        existing_names = set(self._folder.names())
        for name in self._folder.names(staging_dir):
            # Move a partition directory as a whole, or file by file if it already exists.
            files = (
                self._folder.files(f"{staging_dir}/{name}")
                if name in existing_names
                else None
            )
            for path in (
                [name] if files is None else [f"{name}/{file}" for file in files]
            ):
                self._folder.move(f"{staging_dir}/{path}", path)
        self._retire(staging_dir)

    def _retire(self, path: str) -> None:
        if path in self._own:
            self._own.remove(path)
            self._folder.remove_own(path)
        else:
            self._folder.move(path, f"{_SUPERSEDED}/{self._current.write}/{path}")


def _commit_file_name(version: int) -> str:
    return f"{version:012d}.json"


def open_table(
    spark: SparkSession, target: str | None, name: str, partition_by: str | None = None
) -> StoredTable:
    """Open the table `name` under `target`. The table does not have to exist yet."""
    return StoredTable(
        spark, f"{resolve_target_folder(spark, target)}/{name}", partition_by
    )


def publish(
    df: DataFrame,
    target: str | None,
    name: str,
    partition_by: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Overwrite the table `name` under `target` with `df`, and read it back."""
    spark = df.sparkSession
    table = StoredTable(
        spark,
        f"{resolve_target_folder(spark, target)}/{name}",
        partition_by,
        file_format,
    )
    table.replace(df)
    return table.read()
