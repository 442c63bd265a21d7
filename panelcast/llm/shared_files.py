"""File I/O for Spark tasks on storage shared by all executors."""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import SparkFiles
from pyspark.sql import SparkSession


def _is_mounted(path: str) -> bool:
    return path.startswith("file:") or not re.match(r"[a-z0-9]+:/", path)


def _resolve(path: str) -> tuple[fs.FileSystem, str]:
    if _is_mounted(path):
        return fs.LocalFileSystem(use_mmap=True), os.path.abspath(
            path.removeprefix("file:")
        )
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", path))


def open_file(path: str) -> pa.NativeFile:
    """Open a file for reading, memory-mapping it if it is on a mounted file system."""
    filesystem, resolved_path = _resolve(path)
    return filesystem.open_input_file(resolved_path)


@contextmanager
def create_file(path: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically, so that a task can safely run more than once."""
    filesystem, resolved_path = _resolve(path)
    parent_dir = resolved_path.rpartition("/")[0]
    filesystem.create_dir(parent_dir)
    tmp_path = f"{parent_dir}/_unfinished-{uuid.uuid4().hex}"
    try:
        with filesystem.open_output_stream(
            tmp_path, compression=None, buffer_size=1 << 20
        ) as stream:
            yield stream
        filesystem.move(tmp_path, resolved_path)
    except BaseException:
        with suppress(OSError):
            filesystem.delete_file(tmp_path)
        raise


@dataclass(frozen=True)
class ArrayFolder:
    """A directory of Arrow files, each holding a few named one-dimensional arrays."""

    path: str
    is_distributed: bool = False

    def write(self, name: str, **arrays: np.ndarray) -> None:
        columns = {
            k: pa.LargeListArray.from_arrays([0, len(v)], v) for k, v in arrays.items()
        }
        batch = pa.record_batch(columns)
        with create_file(f"{self.path}/{name}.arrow") as stream:
            with pa.ipc.new_file(stream, batch.schema) as writer:
                writer.write_batch(batch)

    def read(self, name: str) -> dict[str, np.ndarray]:
        """Read a file's arrays, as zero-copy views if the file is memory-mapped."""
        directory = (
            SparkFiles.get(os.path.basename(self.path))
            if self.is_distributed
            else self.path
        )
        with open_file(f"{directory}/{name}.arrow") as source:
            batch = pa.ipc.open_file(source).get_batch(0)
        return {key: batch[key].values.to_numpy() for key in batch.schema.names}

    def mappable(self, spark: SparkSession) -> ArrayFolder:
        """Return a version that workers can memory-map. Call only after all writes finish."""
        return self if _is_mounted(self.path) else self.distributed(spark)

    def distributed(self, spark: SparkSession) -> ArrayFolder:
        """Distribute the directory to every executor, including those that start later."""
        spark.sparkContext.addFile(self.path, recursive=True)
        return ArrayFolder(self.path, is_distributed=True)
