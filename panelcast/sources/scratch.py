"""Intermediate tables in the shared folder that ``spark.checkpoint.dir`` names.

A written table survives the loss of any executor, and later passes read only the columns they
need from it, so it is this library's way to cut lineage and to reuse a costly result.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from panelcast.sources.filesystem import TemporaryFolder

_UNCOMPRESSED_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.writer.version": "v1",
}

_scoped_temp_folders: ContextVar[list[TemporaryFolder]] = ContextVar("short_lived")


def checkpoint_folder(spark: SparkSession) -> str:
    """The application's folder under ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a folder that ends with it.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if checkpoint_dir is None and sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        if checkpoint_dir is None:
            checkpoint_dir = TemporaryFolder(
                spark, f"file:{tempfile.gettempdir()}"
            ).path
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the checkpoint directory."""
    return f"{checkpoint_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def temporary_folder(spark: SparkSession) -> TemporaryFolder:
    """Create an empty checkpoint subdirectory with the same lifetime as a materialized table."""
    folder = TemporaryFolder(spark, checkpoint_folder(spark))
    _scoped_temp_folders.get([]).append(folder)
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet and read it back. The files last until the application exits."""
    return _store(df, {})[0]


def materialize_and_measure(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize a DataFrame uncompressed, so the returned byte size reflects the raw data."""
    materialized, folder = _store(df, _UNCOMPRESSED_OPTIONS)
    return materialized, folder.size()


@contextmanager
def short_lived_tables() -> Iterator[None]:
    """Delete the tables this thread materializes inside the block when the block exits.

    Without this, a stream would leak a few tables on every micro-batch.
    """
    folders: list[TemporaryFolder] = []
    token = _scoped_temp_folders.set(folders)
    try:
        yield
    finally:
        _scoped_temp_folders.reset(token)
        for folder in folders:
            folder.remove()


@contextmanager
def lasting_tables() -> Iterator[None]:
    """Exempt a block from cleanup by an enclosing ``short_lived_tables``, for cached results."""
    token = _scoped_temp_folders.set([])
    try:
        yield
    finally:
        _scoped_temp_folders.reset(token)


def _store(df: DataFrame, options: dict[str, str]) -> tuple[DataFrame, TemporaryFolder]:
    spark = df.sparkSession
    folder = temporary_folder(spark)
    df.write.mode("append").options(**options).parquet(folder.path)
    return spark.read.schema(df.schema).parquet(folder.path), folder
