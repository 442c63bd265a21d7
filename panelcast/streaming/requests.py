"""Streaming inference for scoring requests."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from panelcast.concurrency import run_concurrently
from panelcast.models.ensemble import Ensemble
from panelcast.operators.requests import REQUEST_ID, parse_requests
from panelcast.plans.scoring import score_parsed_requests
from panelcast.sources.revisions import (
    DEFAULT_LAYOUT,
    IncrementalTable,
    PartitionLayout,
)
from panelcast.sources.scratch import materialize
from panelcast.streaming.batches import start_foreach_batch


class ScoringStream:
    """Scores each valid request once, even if it arrives late or is duplicated.

    Invalid requests go to a quarantine table and never fail the stream. Requests are deduplicated
    against the output tables, which avoids holding an unbounded set of IDs in memory.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        layout: PartitionLayout = DEFAULT_LAYOUT,
    ):
        self._spark = spark
        self._output_dir = output_dir
        self._tables = {
            name: IncrementalTable(
                spark, f"{output_dir}/{name}", layout.by_id(REQUEST_ID)
            )
            for name in ("replies", "quarantine")
        }

    def start(
        self, requests: DataFrame, model_dir: str, *, interval: str | None = None
    ) -> StreamingQuery:
        """Score a stream of ``request_id`` and JSON ``body`` rows with a saved ensemble."""
        process_batch = partial(self._deliver, Ensemble.load(self._spark, model_dir))
        return start_foreach_batch(
            requests, process_batch, self._output_dir, interval=interval
        )

    def read(self) -> DataFrame | None:
        """Return the stored replies, or None before the first batch."""
        return self._tables["replies"].read()

    def quarantined(self) -> DataFrame | None:
        """Return the quarantined requests with their ``bad_fields``."""
        return self._tables["quarantine"].read()

    def _deliver(self, ensemble: Ensemble, batch: DataFrame, batch_id: int) -> None:
        parsed = materialize(parse_requests(self._unanswered(batch, batch_id)))
        writes = [
            partial(self._tables[name].write, batch_id, df)
            for name, df in score_parsed_requests(ensemble, parsed).items()
        ]
        run_concurrently(self._spark, writes)

    def _unanswered(self, batch: DataFrame, batch_id: int) -> DataFrame:
        partitions = self._tables["replies"].partitions_of(batch)
        for table in self._tables.values():
            processed = table.read(before=batch_id, only=partitions)
            if processed is not None:
                batch = batch.join(processed, REQUEST_ID, "left_anti")
        return batch
