"""Mix sources to target weights using pivotal dependent rounding (Deville and Tille, 1998).

A source with a sampling rate of 2.3 emits each document twice, plus a third copy with probability
0.3. Independent sampling would miss the target by chance, so documents are rounded in pairs:
probability mass, weighted by word count, moves at random from one to the other until one has an
integer copy count. This preserves each document's probability and the source's total word count.

Pairing happens within hash buckets. Each bucket passes at most one fractional document up a
reduction tree, so no task has to process an entire source.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.expressions import (
    to_agg_columns,
    as_column,
    unique_column_name,
)
from panelcast.llm.tasks import (
    DOC_ID,
    TEXT,
    Batches,
    map_batches,
    uniform_hash,
    sanitize_text,
)
from panelcast.llm.words import WORD_PATTERN
from panelcast.operators.joins import null_safe_join
from panelcast.operators.lookup import LookupTable
from panelcast.operators.ranking import SUM, with_running_aggregate
from panelcast.operators.skew import nulls_last
from panelcast.sources.scratch import materialize

SOURCE = "source"


@dataclass(frozen=True)
class CorpusMix:
    """A sampling plan holding the number of copies of each document in a corpus."""

    sizes: DataFrame
    targets: LookupTable
    copies: LookupTable

    @classmethod
    def plan(
        cls,
        docs: DataFrame,
        weights: Mapping[str | None, float] | Sequence[float],
        *,
        budget: float = 1.0,
        max_repeats: int = 3,
        doc_id: str = DOC_ID,
        text: str = TEXT,
        source: str = SOURCE,
        seed: int = 42,
        fan_in: int = 2048,
    ) -> CorpusMix:
        """Allocate ``budget`` times the corpus word count across sources and sample documents.

        ``weights`` is either a mapping of source to weight (unlisted sources get 0) or a sequence
        cycled over the sources in code point order, nulls last. Each target is capped at
        ``max_repeats`` times the source size, and the excess is redistributed by weight. Each
        source ends within half a document of its target, because its last fractional copy count
        is rounded to the nearest integer.

        Null is treated as a regular source, and null text has zero words. Documents with no words
        are never sampled. Rows sharing an id and source, including null ids, are sampled together.
        The result depends only on the rows, ``seed`` and ``fan_in`` (the mean bucket size).
        """
        if budget < 0 or max_repeats < 0 or fan_in < 2:
            raise ValueError(
                "budget and max_repeats cannot be negative, nor fan_in below 2"
            )
        n_words = F.regexp_count(sanitize_text(text), F.lit(WORD_PATTERN)).cast("long")
        sizes = docs.select(
            as_column(doc_id), as_column(source).cast("string"), n_words
        )
        sizes = materialize(sizes.toDF(DOC_ID, SOURCE, "size"))
        sources = sizes.groupBy(SOURCE).agg(
            *to_agg_columns(source_size="sum(size)", n_docs="count(*)")
        )
        weighted = materialize(_with_weights(materialize(sources), weights))
        targets = LookupTable.store(
            _with_targets(weighted, budget, max_repeats), [SOURCE]
        )

        units = (
            sizes.groupBy(DOC_ID, SOURCE)
            .agg(F.sum("size").alias("size"))
            .filter("size > 0")
        )
        units = targets.attach(
            units, [SOURCE], {"copies": "rate", "n": "n_docs"}, keys_as_in=sizes
        )
        max_source_docs = weighted.agg(F.max("n_docs")).first()[0] or 0
        copies = _round_copies(units, max_source_docs, fan_in, seed)
        return cls(sizes, targets, LookupTable.store(copies, [DOC_ID, SOURCE]))

    def report(self) -> DataFrame:
        """Return doc_id, source, size, source_size, target, copies and words ``taken`` per row."""
        target_cols = {"source_size": "source_size", "target": "target"}
        report_df = self.targets.attach(self.sizes, [SOURCE], target_cols)
        join_keys = [DOC_ID, SOURCE]
        report_df = self.copies.attach(
            report_df, join_keys, {"copies": "copies"}, keys_as_in=self.sizes
        )
        return report_df.fillna({"copies": 0}).withColumn(
            "taken", F.expr("copies * size")
        )

    def apply(
        self, docs: DataFrame, *, doc_id: str = DOC_ID, source: str = SOURCE
    ) -> DataFrame:
        """Return the mixed corpus: each sampled row once per copy, with a 1-based ``copy`` index."""
        copies_col = unique_column_name(docs, "_copies")
        join_keys = [doc_id, as_column(source).cast("string")]
        sampled = self.copies.attach(docs, join_keys, {copies_col: "copies"}, "inner")
        return sampled.withColumn(
            "copy", F.explode(F.sequence(F.lit(1), copies_col))
        ).drop(copies_col)


def _with_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    values = [
        float(w)
        for w in (weights.values() if isinstance(weights, Mapping) else weights)
    ]
    if not values or not all(0 <= weight < float("inf") for weight in values):
        raise ValueError(
            "Give at least one weight; all must be finite and not negative"
        )
    if isinstance(weights, Mapping):
        weight_rows = list(zip(weights, values, strict=True))
        weights_df = sources.sparkSession.createDataFrame(
            weight_rows, f"{SOURCE} string, weight double"
        )
        return null_safe_join(sources, weights_df, [SOURCE]).fillna({"weight": 0.0})
    numbered = with_running_aggregate(
        sources, [], nulls_last(SOURCE), SUM, {"number": F.lit(1)}
    )
    weight_index = ((F.col("number") - 1) % len(values)).cast("int")
    return numbered.withColumn("weight", F.get(F.lit(values), weight_index)).drop(
        "number"
    )


def _with_targets(sources: DataFrame, budget: float, max_repeats: int) -> DataFrame:
    """Add each source's ``target`` word count and the implied ``rate`` of copies per document.

    Sources reach their caps in order of size / weight. For each source, assuming that only the
    preceding sources are capped gives a candidate number of words per unit of weight. The correct
    value is the largest candidate.
    """
    cap = max_repeats * F.col("source_size")
    active_sources = sources.filter("weight > 0")
    order = [F.expr("source_size / weight"), *nulls_last(SOURCE)]
    running = with_running_aggregate(
        active_sources, [], order, SUM, {"caps": cap, "weights": F.col("weight")}
    )
    n_words, total_weight = sources.agg(F.sum("source_size"), F.sum("weight")).first()
    remaining_words = budget * (n_words or 0) - (F.col("caps") - cap)
    remaining_weight = F.greatest(
        (total_weight or 0) - F.col("weights") + F.col("weight"), "weight"
    )
    words_per_weight = (
        running.agg(F.max(remaining_words / remaining_weight)).first()[0] or 0.0
    )
    targets = sources.withColumn(
        "target", F.least(cap.cast("double"), words_per_weight * F.col("weight"))
    )
    return targets.withColumn("rate", F.expr("try_divide(target, source_size)"))


def _round_copies(
    units: DataFrame, max_source_docs: int, fan_in: int, seed: int
) -> DataFrame:
    """Round the fractional ``copies`` of each source's ``n`` sampling units, dropping zeros."""
    rounded_dfs, bucket_width = [], 1
    while not rounded_dfs or bucket_width < max_source_docs:
        bucket_width *= fan_in
        hash_slot = F.pmod(F.xxhash64(F.lit(seed), DOC_ID), F.col("n"))
        random_draw = uniform_hash(F.lit(seed), F.lit(bucket_width), DOC_ID, SOURCE)
        bucketed = units.withColumns(
            {"bucket": F.floor(hash_slot / bucket_width), "luck": random_draw}
        )
        bucketed = bucketed.repartition(SOURCE, "bucket")
        bucketed = bucketed.sortWithinPartitions(
            SOURCE, "bucket", F.desc("size"), DOC_ID
        )
        sampled = materialize(map_batches(bucketed, _pivotal_sample, bucketed.schema))
        rounded_dfs.append(sampled.filter("copies = floor(copies)"))
        units = sampled.filter("copies <> floor(copies)")
    for rounded_df in rounded_dfs:
        units = units.unionByName(rounded_df)
    return units.selectExpr(DOC_ID, SOURCE, "int(round(copies)) AS copies").filter(
        "copies > 0"
    )


def _pivotal_sample(batches: Batches) -> Batches:
    """Pair each row with its bucket's pending row. Large rows go first, so few stay fractional."""
    pending = None
    for batch in batches:
        output_rows = []
        for row in batch.to_pylist():
            if pending and (pending[SOURCE], pending["bucket"]) == (
                row[SOURCE],
                row["bucket"],
            ):
                output_rows.append(_pivotal_step(pending, row))
                pending = pending if output_rows[-1] is row else row
            else:
                output_rows += [pending] if pending else []
                pending = row
        yield pa.RecordBatch.from_pylist(output_rows, batch.schema)
    if pending:
        yield pa.RecordBatch.from_pylist([pending], batch.schema)


def _pivotal_step(first: dict, second: dict) -> dict:
    """Transfer mass between two rows in place until one has integer ``copies``; return that row."""

    def headroom(row: dict) -> float:
        return -row["copies"] % 1 * row["size"]

    def residual(row: dict) -> float:
        return row["copies"] % 1 * row["size"]

    gain = min(headroom(first), residual(second))
    loss = min(residual(first), headroom(second))
    first_receives = second["luck"] * (gain + loss) < loss
    receiver, donor, amount = (
        (first, second, gain) if first_receives else (second, first, loss)
    )
    rounded_row = receiver if amount == headroom(receiver) else donor
    receiver["copies"] += amount / receiver["size"]
    donor["copies"] -= amount / donor["size"]
    for row in (receiver, donor):
        if row is rounded_row or abs(row["copies"] - round(row["copies"])) < 1e-12:
            row["copies"] = float(round(row["copies"]))
    return rounded_row
