"""Incremental recomputation of the rows affected by inserts and corrections.

All rows have a stock code and a date. ``tiebreak`` names the id column that distinguishes rows
with the same stock and date, or is None if that pair is already a unique key.

``stored`` may contain several versions of a row; the one with the highest ``delivery`` is current.
Only the rows needed to process a change are deduplicated, which avoids a full-table shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.columns import DATE, DELIVERY, FUTURE_RET, LABEL, MEDIAN_RET
from panelcast.operators.labels import return_exceeds, with_median_label
from panelcast.operators.lookup import LookupTable
from panelcast.operators.quantiles import group_quantiles
from panelcast.operators.ranking import top_n_per_group
from panelcast.operators.series import SeriesWindow, SeriesStep, apply_series_step
from panelcast.operators.skew import GroupSizes
from panelcast.sources.scratch import materialize

CHANGED = "_changed"

# A few corrections change the medians of most dates. Dates with more rows than this get a median
# override instead of a rewrite. The threshold keeps the override table small for intraday feeds too.
_MAX_RELABELED_ROWS = 64


def deduplicate_by_latest_delivery(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the row with the latest delivery for each key. A null delivery counts as the latest."""
    return top_n_per_group(rows, keys, [F.desc_nulls_first(DELIVERY)], 1, "_age").drop(
        "_age"
    )


def recompute_changed_series(
    rows: DataFrame,
    step: SeriesStep,
    *,
    tiebreak: str | None,
    lookback: int,
    lookahead: int,
) -> DataFrame:
    """Recompute a series step for rows marked ``CHANGED`` and rows whose window includes one.

    ``rows`` must include at least ``lookback + lookahead`` rows on each side of every change, where
    they exist. The step runs only on those rows, however far apart a stock's changes are.
    """
    margin = lookback + lookahead

    def apply_step_near_changes(rows: DataFrame, window: SeriesWindow) -> DataFrame:
        flagged = rows.withColumn(
            "_is_near", F.expr(window.any_within(CHANGED, margin, margin))
        )
        is_affected = F.expr(window.any_within(CHANGED, lookback, lookahead))
        return step(flagged.withColumn(CHANGED, is_affected).filter("_is_near"), window)

    # No extra slice overlap is needed: each output row's window is contained in its own slice.
    window_args = {"tiebreak": tiebreak, "lookback": lookback, "lookahead": lookahead}
    return (
        apply_series_step(rows, apply_step_near_changes, **window_args)
        .filter(CHANGED)
        .drop(CHANGED, "_is_near")
    )


def compute_initial_labels(rows: DataFrame) -> DataFrame:
    """Label the initial load of a table, materializing and shuffling only dates and returns."""
    returns = materialize(rows.select(DATE, FUTURE_RET))
    medians = LookupTable.store(_medians(returns), [DATE])
    return _with_label(
        medians.attach(rows, [DATE], {MEDIAN_RET: MEDIAN_RET}, keys_as_in=returns)
    )


def compute_label_updates(
    stored: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    overrides: DataFrame | None,
) -> tuple[DataFrame, DataFrame]:
    """Return the labelled rows to write and the overrides for ``apply_median_overrides``.

    Stored rows are relabelled when their date's median changes, unless the date has many rows or
    is already in ``overrides``. ``updates`` must be materialized and have all the table's columns
    except ``median_future_ret`` and ``y``.
    """
    dates = LookupTable.store(updates.select(DATE).distinct(), [DATE])
    existing = dates.attach(stored, [DATE], how="left_semi").withColumnRenamed(
        MEDIAN_RET, "_was"
    )
    versions = updates.unionByName(existing.drop(LABEL), allowMissingColumns=True)
    sizes = GroupSizes(versions)
    override_dates = (
        versions.groupBy(DATE)
        .count()
        .filter(F.col("count") > _MAX_RELABELED_ROWS)
        .select(DATE)
    )
    if overrides is not None:
        override_dates = override_dates.union(
            dates.attach(overrides.select(DATE), [DATE], how="left_semi")
        ).distinct()
    override_dates = LookupTable.store(override_dates, [DATE])

    returns = override_dates.attach(
        versions.select(*keys, FUTURE_RET, DELIVERY), [DATE], how="left_semi"
    )
    if not sizes.has_large([DATE]):
        # Partition by date so that deduplication and the median computation share one shuffle.
        returns = returns.repartition(DATE)
    new_medians = _medians(deduplicate_by_latest_delivery(returns, keys), sizes)
    medians = LookupTable.store(
        override_dates.table.join(new_medians, DATE, "left"), [DATE]
    )
    override_rows = _with_label(
        medians.attach(updates, [DATE], {MEDIAN_RET: MEDIAN_RET}, "inner")
    )

    rewrite_rows = deduplicate_by_latest_delivery(
        override_dates.attach(versions, [DATE], how="left_anti"), keys
    )
    median_changed = ~F.col(MEDIAN_RET).eqNullSafe(F.col("_was"))
    rewrite_rows = with_median_label(rewrite_rows, sizes=sizes).filter(
        F.isnull(DELIVERY) | median_changed
    )
    return rewrite_rows.drop(DELIVERY, "_was").unionByName(override_rows), medians.table


def apply_median_overrides(rows: DataFrame, overrides: DataFrame) -> DataFrame:
    """Relabel the rows whose date has a median override."""
    medians = LookupTable.store(
        overrides.select(DATE, F.struct(MEDIAN_RET).alias("entry")), [DATE]
    )
    median = F.expr(f"if(_entry IS NULL, {MEDIAN_RET}, _entry.{MEDIAN_RET})")
    rows = medians.attach(rows, [DATE], {"_entry": "entry"})
    return _with_label(rows.withColumn(MEDIAN_RET, median).drop("_entry"))


def _medians(returns: DataFrame, sizes: GroupSizes | None = None) -> DataFrame:
    return group_quantiles(returns, [DATE], FUTURE_RET, {MEDIAN_RET: 0.5}, sizes=sizes)


def _with_label(rows: DataFrame) -> DataFrame:
    return rows.withColumn(LABEL, return_exceeds(MEDIAN_RET))
