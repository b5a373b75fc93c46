"""Scratch storage in the cluster's shared directory, configured by `spark.checkpoint.dir`."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketbook.sources.files import ScratchFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scoped_folders: ContextVar[list[ScratchFolder]] = ContextVar("scoped_folders")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors.

    It must be configured except in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="basketbook-"))
        shared_dir = sc.getCheckpointDir()
    return f"{shared_dir.rstrip('/')}/basketbook"


def resolve_target_folder(spark: SparkSession, target: str | None) -> str:
    """Return a job's output directory: `target`, or a unique path under the shared directory."""
    if target is None:
        return f"{get_shared_folder(spark)}/run-{uuid.uuid4().hex}"
    return str(target).rstrip("/")


def materialize(df: DataFrame, read_session: SparkSession | None = None) -> DataFrame:
    """Write `df` to a scratch table and read it back, using `read_session` if given.

    Unlike caching, this survives executor loss and truncates the lineage. It also gives Spark
    accurate size statistics for deciding whether to broadcast the table in later joins.
    """
    spark = read_session or df.sparkSession
    scratch = ScratchFolder(spark, get_shared_folder(spark))
    _scoped_folders.get([]).append(scratch)
    df.write.parquet(f"{scratch.location}/rows")
    return spark.read.schema(df.schema).parquet(f"{scratch.location}/rows")


def materialize_partitioned(df: DataFrame, *columns: str) -> DataFrame:
    """Like `materialize`, but partition by `columns` to enable partition pruning."""
    spark = df.sparkSession
    scratch = ScratchFolder(spark, get_shared_folder(spark))
    _scoped_folders.get([]).append(scratch)
    df.write.parquet(f"{scratch.location}/rows", partitionBy=list(columns))
    return spark.read.schema(df.schema).parquet(f"{scratch.location}/rows")


def materialize_together(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize several DataFrames in one query, so that a shared shuffle runs only once.

    Columns with the same name must have the same type.
    """
    tagged_dfs = (df.withColumn("_part", F.lit(index)) for index, df in enumerate(dfs))
    union_df = materialize(
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tagged_dfs)
    )
    return [
        union_df.filter(F.col("_part") == index).select(*df.columns)
        for index, df in enumerate(dfs)
    ]


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch tables created in this context when it exits, instead of on Spark shutdown."""
    folders: list[ScratchFolder] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.discard()
