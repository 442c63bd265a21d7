"""Helpers for vectorized text processing in Spark tasks, using chunks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelcast.functions.expressions import as_column, unique_column_name
from panelcast.llm.arrays import sizes_to_offsets, run_starts
from panelcast.shipping import ship_package

DOC_ID = "doc_id"
TEXT = "text"

# Per-chunk limits. Texts are never split, so a chunk's last text may take it over the byte limit.
CHUNK_BYTES = 1 << 21
CHUNK_ROWS = 1024

Batches = Iterable[pa.RecordBatch]
Item = TypeVar("Item")


def sanitize_text(text_col: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(as_column(text_col).cast("string")), F.lit(""))


def chunk_slices(sizes: np.ndarray, max_size: int, max_rows: int) -> Iterator[slice]:
    """Split rows into consecutive slices that end once they reach either limit."""
    starts = run_starts(sizes_to_offsets(sizes)[:-1] // max_size).tolist()
    for start, end in pairwise([*starts, len(sizes)]):
        for chunk_start in range(start, end, max_rows):
            yield slice(chunk_start, min(chunk_start + max_rows, end))


def chunk_texts(texts: pa.Array) -> Iterator[pa.Array]:
    """Split a batch of non-null texts into consecutive chunks of bounded size."""
    sizes = pc.binary_length(texts).to_numpy()
    return (
        texts[row_slice] for row_slice in chunk_slices(sizes, CHUNK_BYTES, CHUNK_ROWS)
    )


def batch_by_size(
    items: Iterable[Item], size_fn: Callable[[Item], int], limit: int
) -> Iterator[list[Item]]:
    """Batch consecutive items, yielding each batch once its total size reaches ``limit``."""
    batch, batch_size = [], 0
    for item in items:
        batch.append(item)
        batch_size += size_fn(item)
        if batch_size >= limit:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, text_col: str
) -> Column:
    """Apply ``func`` as an Arrow UDF to chunks of sanitized text, returning one value per text."""

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(chunk) for chunk in chunk_texts(texts)])

    ship_package(SparkSession.active())
    # Mark the UDF nondeterministic so the optimiser does not re-evaluate it for a filter on it.
    return F.arrow_udf(process_batch, return_type).asNondeterministic()(
        sanitize_text(text_col)
    )


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Ship this package to the executors and apply ``func`` with ``mapInArrow``."""
    ship_package(df.sparkSession)
    return df.mapInArrow(func, schema)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a column, replacing any column of the same name."""
    tmp_col = unique_column_name(df, "_record")
    df = df.withColumn(tmp_col, struct_col)
    fields = {name: F.col(tmp_col)[name] for name in df.schema[tmp_col].dataType.names}
    return df.withColumns(fields).drop(tmp_col)


def uniform_hash(*keys: Column | str) -> Column:
    """Hash the keys to a deterministic pseudorandom number in [0, 1)."""
    return F.pmod(F.xxhash64(*keys), F.lit(2**53)) / 2**53


def bounded_sample(df: DataFrame, keys: Sequence[str], n_rows: int) -> DataFrame:
    """Sample the ``n_rows`` rows with the lowest key hashes, independent of partitioning."""
    key_hash = uniform_hash(*keys)
    fraction = min(1.0, (2 * n_rows + 100) / max(df.count(), 1))
    return df.filter(key_hash < fraction).orderBy(key_hash, *keys).limit(n_rows)


def broadcast(spark: SparkSession, value: Any) -> Broadcast:
    """Ship this package to the executors and broadcast ``value``. Workers cache it across tasks."""
    ship_package(spark)
    return spark.sparkContext.broadcast(value)
