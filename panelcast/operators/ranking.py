"""Exact running aggregates, row numbers and ranks for groups that span many tasks."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.expressions import (
    UNBOUNDED_FRAME,
    to_agg_columns,
    to_column_map,
    over,
    quoted,
)
from panelcast.operators.joins import null_safe_join
from panelcast.operators.skew import SLICE, GroupSizes, plan_group_slices

# Spark pads part-file numbers to five digits; beyond that, file names no longer sort in row order.
_MAX_FILES = 90_000

_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


class Accumulator(NamedTuple):
    """An aggregate function and a merge function that combines its partial results across slices."""

    aggregate: Callable[[Column | str], Column]
    merge: Callable[[Column, Column], Column]


SUM = Accumulator(F.sum, lambda acc, x: acc + x)
PRODUCT = Accumulator(F.product, lambda acc, x: acc * x)
MAXIMUM = Accumulator(F.max, F.greatest)


def with_running_aggregate(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    accumulator: Accumulator,
    values: Mapping[str, Column],
    *,
    sizes: GroupSizes | None = None,
) -> DataFrame:
    """Add a per-group running aggregate of each named value, including the current row.

    ``order`` is ascending and must be unique within each group.
    """
    df, boundaries = plan_group_slices(df, by, order, sizes)
    if boundaries is None:
        return _running_aggregate_over_window(df, by, order, accumulator, values)
    sliced = boundaries.assign(df)
    partials = _running_aggregate_over_window(
        sliced, [*by, SLICE], order, accumulator, values
    )
    return _merge_earlier_slices(partials, sliced, by, accumulator, values).drop(SLICE)


def running_aggregate_over_slices(
    sliced: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    accumulator: Accumulator,
    values: Mapping[str, Column],
) -> DataFrame:
    """Like ``with_running_aggregate``, using an existing ``SLICE`` that increases with ``order``."""
    partials = _running_aggregate_over_window(
        sliced, [*by, SLICE], order, accumulator, values
    )
    return _merge_earlier_slices(
        partials, sliced, by, accumulator, values, slice_key=[*by, SLICE]
    )


def _running_aggregate_over_window(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    accumulator: Accumulator,
    values: Mapping[str, Column],
) -> DataFrame:
    window = (
        Window.partitionBy(*by)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return df.withColumns(
        {
            name: accumulator.aggregate(value).over(window)
            for name, value in values.items()
        }
    )


def _merge_earlier_slices(
    partials: DataFrame,
    sliced: DataFrame,
    by: Sequence[str],
    accumulator: Accumulator,
    values: Mapping[str, Column],
    slice_key: Sequence[str] = (SLICE,),
) -> DataFrame:
    """Merge per-slice results with the totals of preceding slices. Broadcasts one row per slice."""
    preceding = (
        Window.partitionBy(*by)
        .orderBy(SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    totals = (
        sliced.filter(F.col(SLICE).isNotNull())
        .groupBy(*by, SLICE)
        .agg(
            *[
                accumulator.aggregate(value).alias(name)
                for name, value in values.items()
            ]
        )
    )
    prefix = F.struct(
        *[accumulator.aggregate(name).over(preceding).alias(name) for name in values]
    )
    prefix_totals = totals.select(*slice_key, prefix.alias("_earlier"))

    def merge_prefix(name: str) -> Column:
        previous = F.col("_earlier")[name]
        current = F.col(name)
        return F.coalesce(accumulator.merge(previous, current), current, previous)

    joined = null_safe_join(partials, F.broadcast(prefix_totals), slice_key)
    return joined.withColumns({name: merge_prefix(name) for name in values}).drop(
        "_earlier"
    )


def sort_with_index(
    df: DataFrame, order: Sequence[Column | str], index_col: str
) -> DataFrame:
    """Sort by a unique ascending ``order`` and add a zero-based row index, in one shuffle.

    Partitions are ordered too, so the output files are globally sorted when read in name order.
    ``df`` is scanned more than once; materialize it first if it is expensive to compute.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    boundaries = GroupSizes(df, min_slices=parallelism, max_slices=_MAX_FILES).cuts(
        df, [], order
    )
    increment = {index_col: F.lit(1)}
    if boundaries is None:
        numbered = _running_aggregate_over_window(
            df, [], order, SUM, increment
        ).sortWithinPartitions(*order)
    else:
        sliced = boundaries.assign(df)
        repartitioned = sliced.repartitionById(boundaries.most_cuts + 1, SLICE)
        partials = _running_aggregate_over_window(
            repartitioned, [SLICE], order, SUM, increment
        )
        numbered = _merge_earlier_slices(partials, sliced, [], SUM, increment)
        numbered = numbered.sortWithinPartitions(SLICE, *order).drop(SLICE)
    return numbered.withColumn(index_col, F.col(index_col) - 1)


def with_average_rank(
    df: DataFrame,
    by: Sequence[str],
    value_col: str,
    rank_col: str,
    *,
    sizes: GroupSizes | None = None,
) -> DataFrame:
    """Add the one-based rank of a non-null value within its group. Ties get their average rank."""
    df, boundaries = plan_group_slices(df, by, [value_col], sizes)
    if boundaries is None:
        return df.withColumn(rank_col, _average_rank(by, value_col))

    # An odd-numbered slice contains a single value, possibly repeated millions of times. Its rank
    # follows from the row counts, so its rows bypass the window.
    sliced = boundaries.assign(df, isolate_ties=True)
    is_tie_slice = F.col(SLICE).bitwiseAND(1).eqNullSafe(1)
    ranked = sliced.filter(~is_tie_slice).withColumn(
        rank_col, _average_rank([*by, SLICE], value_col)
    )
    ranked = ranked.unionByName(sliced.filter(is_tie_slice), allowMissingColumns=True)
    with_counts = null_safe_join(ranked, F.broadcast(slice_counts(sliced, by)), [SLICE])
    rank_sql = (
        f"coalesce(_n_before, 0) + coalesce({quoted(rank_col)}, (_n_slice + 1) / 2)"
    )
    return with_counts.select(*df.columns, F.expr(rank_sql).alias(rank_col))


def _average_rank(by: Sequence[str], value_col: str) -> Column:
    window_sql = over(by, quoted(value_col))
    return F.expr(f"(rank() {window_sql} + count(*) {window_sql}) / 2")


def slice_counts(sliced: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return, for each slice, the row counts of the slice, its preceding slices and its group."""
    totals = to_column_map(
        _n_before=f"sum(_n_slice) {over(by, SLICE)} - _n_slice",
        _n_group=f"sum(_n_slice) {over(by, SLICE, UNBOUNDED_FRAME)}",
    )
    slices = sliced.filter(F.isnotnull(SLICE)).groupBy(*by, SLICE)
    return (
        slices.agg(*to_agg_columns(_n_slice="count(*)")).withColumns(totals).drop(*by)
    )


def can_push_down_group_limit(df: DataFrame, n_rows: int) -> bool:
    """Return whether Spark applies this per-group limit map-side, before the shuffle."""
    return n_rows <= int(df.sparkSession.conf.get(_GROUP_LIMIT_SETTING))


def top_n_per_group(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    n_rows: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n_rows`` rows of each group, numbered from 1 in ``rank_col``.

    Limit pushdown keeps the shuffle small for large groups. Limits that cannot use it are rejected.
    """
    if n_rows < 1 or not can_push_down_group_limit(df, n_rows):
        raise ValueError(
            f"Rows per group must lie between 1 and {_GROUP_LIMIT_SETTING}"
        )
    numbered = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    )
    return numbered.filter(F.col(rank_col) <= n_rows)
