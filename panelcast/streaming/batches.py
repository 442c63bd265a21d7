"""Helpers for streaming queries that write numbered micro-batches to incremental tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from panelcast.sources.scratch import short_lived_tables


def read_file_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    *,
    file_format: str = "parquet",
    files_per_batch: int = 1000,
) -> DataFrame:
    """Stream the files arriving in a directory. The jobs also accept any other streaming source."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.format(file_format).load(str(folder))


def start_foreach_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output_dir: str,
    *,
    interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``process_batch(batch, batch_id)`` for each micro-batch, resuming from the checkpoint.

    With an ``interval`` such as '1 minute' the query keeps running; otherwise it stops after
    processing the available data. Spark retries an interrupted batch with the same ID. The
    checkpoint is stored inside ``output_dir`` so its batch IDs stay in sync with the tables.
    """

    def process_with_cleanup(batch: DataFrame, batch_id: int) -> None:
        with short_lived_tables():
            process_batch(batch, batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(process_with_cleanup)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{output_dir}/_checkpoint")
        .trigger(**trigger)
        .start()
    )
