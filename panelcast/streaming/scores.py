"""Streaming jobs that blend and evaluate model scores."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from panelcast.columns import DATE, DELIVERY, FUTURE_RET, LABEL
from panelcast.functions.numbers import finite_or_null
from panelcast.functions.scores import TREE_WEIGHT, threshold_label
from panelcast.operators.blending import (
    NET_PROB,
    TREE_PROB,
    with_blend,
    with_ensemble_probability,
)
from panelcast.operators.classification import (
    CONFUSION_CELLS,
    confusion_counts,
    with_accuracy_and_f1,
)
from panelcast.sources.revisions import (
    DEFAULT_LAYOUT,
    IncrementalTable,
    PartitionLayout,
)
from panelcast.sources.scratch import materialize, temporary_folder
from panelcast.streaming.batches import start_foreach_batch

_IS_MISSING_SCORE = f"{TREE_PROB} IS NULL OR {NET_PROB} IS NULL"


class BlendStream:
    """Emits a row's blended probability once both models have scored it.

    Either score can be arbitrarily late, so a stream-stream join could never evict state.
    Instead, a score is buffered in a table only if the other model's score has not arrived.
    Once matched, it is dropped at its partition's next compaction.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        row_id: str,
        weight: float = TREE_WEIGHT,
        layout: PartitionLayout = DEFAULT_LAYOUT,
    ):
        self._output_dir = output_dir
        self._row_id = row_id
        self._weight = weight
        partition_expr = layout.by_id(row_id)
        self._early = IncrementalTable(
            spark, f"{output_dir}/early", partition_expr, [row_id], _IS_MISSING_SCORE
        )
        self._blended = IncrementalTable(spark, f"{output_dir}/blended", partition_expr)

    def start(
        self,
        tree_probs: DataFrame,
        net_logits: DataFrame,
        *,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Consume a ``tree_prob`` stream and a ``logits`` stream, each with unique row IDs."""
        tree_scores = tree_probs.select(
            self._row_id, finite_or_null(TREE_PROB).alias(TREE_PROB)
        )
        net_scores = with_ensemble_probability(net_logits).select(
            self._row_id, NET_PROB
        )
        scores = tree_scores.dropna().unionByName(
            net_scores.dropna(), allowMissingColumns=True
        )
        return start_foreach_batch(
            scores, self._deliver, self._output_dir, interval=interval
        )

    def read(self) -> DataFrame | None:
        """Return the blended scores, or None before the first batch."""
        return self._blended.read()

    def _deliver(self, batch: DataFrame, batch_id: int) -> None:
        scores = batch.withColumn("_is_new", F.lit(True))
        buffered = self._early.versions(batch_id, self._early.partitions_of(batch))
        if buffered is not None:
            scores = scores.unionByName(
                buffered.drop(DELIVERY).withColumn("_is_new", F.lit(False))
            )
        max_aggs = [
            F.max(name).alias(name) for name in (TREE_PROB, NET_PROB, "_is_new")
        ]
        merged = scores.groupBy(self._row_id).agg(
            *max_aggs, F.min("_is_new").alias("_is_all_new")
        )
        merged = materialize(merged.filter("_is_new"))
        buffer_updates = merged.filter(
            f"{_IS_MISSING_SCORE} OR NOT _is_all_new"
        ).select(*batch.columns)
        self._early.write(batch_id, buffer_updates)
        matched = merged.select(*batch.columns).dropna()
        self._blended.write(batch_id, with_blend(matched, weight=self._weight))


class DailyMetricsStream:
    """Incrementally updates each date's confusion counts, accuracy and F1.

    A stream-static join would shuffle the whole panel in every batch. Instead, the labels are
    partitioned by ID range, and each batch reads only the partitions containing its IDs.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        row_id: str,
        layout: PartitionLayout = DEFAULT_LAYOUT,
    ):
        self._output_dir = output_dir
        self._row_id = row_id
        self._by_id = layout.by_id(row_id)
        self._table = IncrementalTable(
            spark, f"{output_dir}/metrics", layout.by_date(DATE), [DATE]
        )

    def start(
        self,
        scores: DataFrame,
        score_col: str,
        labeled: DataFrame,
        *,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Evaluate a stream of scores against labeled panel rows with a known forward return."""
        labels = labeled.dropna(subset=[DATE, FUTURE_RET]).select(
            self._row_id, DATE, LABEL
        )
        spark = labeled.sparkSession
        label_table = IncrementalTable(spark, temporary_folder(spark).path, self._by_id)
        label_table.write(0, labels)
        process_batch = partial(self._deliver, label_table)
        predictions = scores.select(
            self._row_id, threshold_label(score_col).alias("prediction")
        ).dropna()
        return start_foreach_batch(
            predictions, process_batch, self._output_dir, interval=interval
        )

    def read(self) -> DataFrame | None:
        """Return the current metrics, or None before the first batch."""
        return self._table.read()

    def _deliver(
        self, label_table: IncrementalTable, batch: DataFrame, batch_id: int
    ) -> None:
        matched = batch.join(
            label_table.read(only=label_table.partitions_of(batch)), self._row_id
        )
        counts = confusion_counts(matched, "prediction", by=[DATE])
        counts = materialize(counts).withColumn("_is_new", F.lit(True))
        previous_metrics = self._table.read(batch_id, self._table.partitions_of(counts))
        if previous_metrics is not None:
            counts = counts.unionByName(previous_metrics, allowMissingColumns=True)
        sum_aggs = [F.sum(cell).alias(cell) for cell in CONFUSION_CELLS]
        totals = counts.groupBy(DATE).agg(*sum_aggs, F.max("_is_new").alias("_is_new"))
        self._table.write(
            batch_id, with_accuracy_and_f1(totals.filter("_is_new").drop("_is_new"))
        )
