"""Read and write panels and results as Parquet, ORC or CSV directories."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from panelcast.concurrency import run_concurrently
from panelcast.functions.expressions import as_column
from panelcast.operators.ranking import sort_with_index
from panelcast.operators.reshape import union_with_source
from panelcast.sources import filesystem

logger = logging.getLogger(__name__)

# RFC 4180: escape quotes by doubling them, and preserve whitespace and line breaks in fields.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class WrittenTable(NamedTuple):
    """The output path of a written table and a DataFrame that reads from it."""

    path: str
    rows: DataFrame


def read_table(
    spark: SparkSession, path: str, file_format: str = "parquet", **options: object
) -> DataFrame:
    """Read a file or directory, raising ``FileNotFoundError`` if the path does not exist.

    CSV columns are read as strings to preserve leading zeros in codes. Multiline fields are
    enabled, which limits each file to one task; pass ``multiLine=False`` to let Spark split
    large files that have no multiline fields.
    """
    if file_format == "csv":
        options = _CSV_OPTIONS | {"multiLine": True} | options
    try:
        return spark.read.load(str(path), format=file_format, **options)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            raise FileNotFoundError(f"No table at {path}") from error
        raise


def _safe_overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Return a writer that only overwrites Spark output, so a mistyped path deletes nothing else."""
    if not filesystem.exists(df.sparkSession, f"{path}/_SUCCESS"):
        names = filesystem.list_names(df.sparkSession, path)
        if not all(name.startswith(("part-", "_temporary")) for name in names):
            raise FileExistsError(
                f"{path} holds files that are not a table written by Spark"
            )
    return df.write.mode("overwrite")


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite a directory with UTF-8 CSV files, each with a header."""
    _safe_overwrite_writer(df, path).options(**_CSV_OPTIONS).csv(str(path))


def write_parquet(df: DataFrame, path: str) -> WrittenTable:
    """Overwrite a Parquet directory. The result is readable even if the table is empty."""
    _safe_overwrite_writer(df, path).parquet(str(path))
    return WrittenTable(
        str(path), df.sparkSession.read.schema(df.schema).parquet(str(path))
    )


def write_tables(
    tables: Mapping[str, DataFrame], folder: str
) -> dict[str, WrittenTable]:
    """Overwrite one Parquet directory per table, running the writes concurrently."""
    writes = [
        partial(write_parquet, df, f"{folder}/{name}") for name, df in tables.items()
    ]
    spark = next(iter(tables.values())).sparkSession
    return dict(zip(tables, run_concurrently(spark, writes)))


def report_row_counts(outputs: Mapping[str, WrittenTable]) -> dict[str, int]:
    """Log and return each table's row count, computed from Parquet footers in a single job."""
    names_df = union_with_source(
        {name: output.rows.select() for name, output in outputs.items()}, "name"
    )
    counts = dict.fromkeys(outputs, 0) | dict(
        names_df.groupBy("name").count().collect()
    )
    for name, output in outputs.items():
        logger.info("Wrote %d %s rows to %s", counts[name], name, output.path)
    return counts


def write_predictions(
    df: DataFrame, key: str, prediction: Column | str, path: str
) -> DataFrame:
    """Overwrite a CSV directory with ``Index,Prediction`` rows and read it back.

    ``Index`` is zero-based, follows ascending ``key`` and increases across files in name order.
    """
    predictions = df.select(
        key, as_column(prediction).cast("bigint").alias("Prediction")
    )
    indexed = sort_with_index(predictions, [key], "Index").select("Index", "Prediction")
    write_csv(indexed, path)
    return read_table(
        df.sparkSession, path, "csv", schema=indexed.schema, multiLine=False
    )


def files_digest(spark: SparkSession, *paths: str) -> int | None:
    """Hash the tables' file paths, sizes and modification times; None if there are no files."""
    files = spark.read.load(
        list(map(str, paths)), "binaryFile", recursiveFileLookup=True
    )
    metadata = files.select("path", "length", "modificationTime")
    return metadata.agg(F.bit_xor(F.xxhash64(*metadata.columns))).first()[0]
