"""Skew handling: detect groups too large for one task and range-partition them into slices.

A window function processes each group in a single task. One heavily quoted stock, one date or one
class can account for much of a table, so operators check ``GroupSizes`` first. If a group is
skewed, they evaluate the window per slice and merge the partial results exactly.

Sampling only determines the slice boundaries. It never affects the results.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.functions.expressions import (
    UNBOUNDED_FRAME,
    to_agg_columns,
    as_column,
    to_column_map,
    over,
    quoted,
    record,
)
from panelcast.operators.joins import null_safe_join
from panelcast.sources.scratch import materialize

SLICE = "_slice"

# Session config key for the target number of rows per window partition, and its default.
SLICE_ROWS_SETTING = "spark.panelcast.sliceRows"
DEFAULT_SLICE_ROWS = 125_000

# Slice size grows to stay within this count, which bounds every table with one row per slice.
MAX_SLICES = 1_000_000

# Rows sampled per slice. Every slice between two boundaries has at least this many rows.
SAMPLE_PER_SLICE = 32


def nulls_last(*names: str) -> list[Column]:
    """Return ascending sort keys that put each column's nulls last."""
    return [key for name in names for key in (F.isnull(quoted(name)), as_column(name))]


def composite_sort_key(order: Sequence[Column | str]) -> Column:
    """Combine ascending sort keys into a single comparable column."""
    if len(order) == 1:
        return as_column(order[0])
    return record({f"key{index}": as_column(key) for index, key in enumerate(order)})


@dataclass(frozen=True)
class SliceBoundaries:
    """Range boundaries for splitting large groups, stored as one sorted array per group."""

    by: Sequence[str]
    order: Sequence[Column | str]
    lists: DataFrame
    most_cuts: int

    def assign(self, df: DataFrame, *, isolate_ties: bool = False) -> DataFrame:
        """Add ``SLICE``: an id that increases with the sort order, or null for unsplit groups.

        Rows with equal sort keys share a slice. With ``isolate_ties``, rows exactly on a boundary
        get their own odd-numbered slice; a very frequent sort key is always a boundary.

        Slice ids are unique across groups, so a table with one row per slice needs no group keys
        and its size in bytes is bounded regardless of key length.
        """
        rows = df.withColumn("_position", composite_sort_key(self.order))
        if self.by:
            rows = null_safe_join(rows, F.broadcast(self.lists), self.by)
        else:
            rows = rows.withColumn("_cuts", self.lists.select("_cuts").scalar())

        # Binary search for the number of boundaries at or before the row, one bit at a time.
        rows = rows.withColumn("_found", F.expr("if(_cuts IS NULL, NULL, 0)"))
        for bit in reversed(range(self.most_cuts.bit_length())):
            step = f"if(get(_cuts, _found + {2**bit - 1}) <= _position, {2**bit}, 0)"
            rows = rows.withColumn("_found", F.expr(f"_found + {step}"))
        on_boundary = "int(get(_cuts, _found - 1) <=> _position)"
        range_id = "(_first_slice + _found)" if self.by else "_found"
        slice_id = f"2 * {range_id} - {on_boundary}" if isolate_ties else range_id

        # The single-element explode blocks predicate pushdown of SLICE filters into the search,
        # where every step would be inlined twice into the next.
        return rows.selectExpr(
            *map(quoted, df.columns), f"explode(array({slice_id})) AS {SLICE}"
        )

    def uncut(self, df: DataFrame) -> DataFrame:
        """Return the rows of the groups that are not split."""
        if not self.by:
            return df.limit(0)
        return null_safe_join(
            df, F.broadcast(self.lists.select(*self.by)), self.by, "left_anti"
        )


class GroupSizes:
    """Detects large groups in a DataFrame. Size estimates are computed lazily and cached.

    Operators accept an instance as ``sizes``. Build it on the materialized input and reuse it: it
    stays valid for any derived DataFrame that adds no rows to a group, and it avoids computing
    that DataFrame just to measure it.
    """

    def __init__(
        self, df: DataFrame, *, min_slices: int = 1, max_slices: int = MAX_SLICES
    ):
        """Size slices so that all of ``df`` would fill about ``min_slices`` to ``max_slices``."""
        self._df = df
        self._min_slices = min_slices
        self._max_slices = max_slices
        self._large: dict[tuple[str, ...], DataFrame | None] = {}

    @cached_property
    def n_rows(self) -> int:
        return self._df.count()

    @cached_property
    def slice_rows(self) -> int:
        target_rows = int(
            self._df.sparkSession.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS))
        )
        target_rows = min(target_rows, math.ceil(self.n_rows / self._min_slices))
        return max(
            target_rows, SAMPLE_PER_SLICE, math.ceil(self.n_rows / self._max_slices)
        )

    @property
    def is_small(self) -> bool:
        """Whether the DataFrame has too few rows to contain a large group."""
        return self.n_rows < 2 * self.slice_rows

    def has_large(self, by: Sequence[str], *, count_nulls: bool = True) -> bool:
        """Return whether any group may fill two or more slices.

        Keys missing from the measured DataFrame can only subdivide groups, so they are ignored.
        If ``count_nulls`` is false, groups with a null key are ignored too.
        """
        known_keys = [name for name in by if name in self._df.columns]
        if not known_keys:
            return not self.is_small
        groups = self.large_groups(known_keys)
        return groups is not None and (count_nulls or not groups.dropna().isEmpty())

    def large_groups(self, by: Sequence[str]) -> DataFrame | None:
        """Return the keys of large groups (fewer than ``MAX_SLICES``), or None if there are none."""
        if self.is_small:
            return None
        if tuple(by) not in self._large:
            sample = self._sample(self._df.select(*by))
            counts = sample.groupBy(*by).agg(F.count("*").alias("_sampled"))
            groups = counts.filter(F.col("_sampled") >= 2 * SAMPLE_PER_SLICE).select(
                *by
            )
            keys = groups.toArrow()
            self._large[tuple(by)] = (
                _collect_as_literal_table(groups, keys) if keys.num_rows else None
            )
        return self._large[tuple(by)]

    def cuts(
        self,
        df: DataFrame,
        by: Sequence[str],
        order: Sequence[Column | str],
        *,
        distinct: bool = False,
        min_rows: int = 0,
    ) -> SliceBoundaries | None:
        """Return boundaries for similarly sized slices of large groups, or None if none is large.

        With ``distinct``, duplicate sort keys count once, which guarantees each slice
        ``SAMPLE_PER_SLICE`` distinct keys, or ``min_rows`` if greater, even when keys repeat.
        """
        if self.is_small:
            return None
        sample = self._sample(
            df.select(*by, composite_sort_key(order).alias("_position"))
        )
        numbered = (sample.distinct() if distinct else sample).withColumns(
            to_column_map(
                _before=f"row_number() {over(by, '_position')} - 1",
                _sampled=f"count(*) {over(by, '_position', UNBOUNDED_FRAME)}",
            )
        )
        stride = max(SAMPLE_PER_SLICE, min_rows)
        is_boundary = f"_before % {stride} = 0 AND _before BETWEEN {stride} AND _sampled - {stride}"
        boundaries = (
            numbered.filter(is_boundary)
            .groupBy(*by, "_sampled")
            .agg(*to_agg_columns(_cuts="sort_array(collect_set(_position))"))
            .drop("_sampled")
        )
        collected = boundaries.toArrow()
        if not collected.num_rows:
            return None
        boundary_counts = list(map(len, collected["_cuts"]))
        slice_offsets = accumulate((n + 1 for n in boundary_counts[:-1]), initial=0)
        collected = collected.append_column(
            "_first_slice", pa.array(slice_offsets, pa.int32())
        )
        boundaries = _collect_as_literal_table(
            boundaries.withColumn("_first_slice", F.lit(0)), collected
        )
        return SliceBoundaries(by, order, boundaries, max(boundary_counts))

    def _sample(self, df: DataFrame) -> DataFrame:
        return df.sample(SAMPLE_PER_SLICE / self.slice_rows, seed=0)


def _collect_as_literal_table(df: DataFrame, rows: pa.Table) -> DataFrame:
    """Rebuild ``df`` from its collected rows so that every pass and retry reads the same data."""
    return df.sparkSession.createDataFrame(rows, df.schema)


def plan_group_slices(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    sizes: GroupSizes | None,
) -> tuple[DataFrame, SliceBoundaries | None]:
    """Return the DataFrame and its slice boundaries for a multi-pass operator over large groups.

    If the ``sizes`` of its input are given, ``df`` is assumed to be expensive to compute and is
    materialized before those passes. Otherwise it is assumed to be cheap to scan.
    """
    if sizes is not None:
        if not sizes.has_large(by):
            return df, None
        df = materialize(df)
    return df, GroupSizes(df).cuts(df, by, order)
