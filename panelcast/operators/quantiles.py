"""Exact, linearly interpolated quantiles per group.

Spark's ``percentile`` buffers a group's values in one task's memory, so it is used only for groups
known to be small enough. A large group is never shuffled in full: rows are counted per slice, and
only the slices that contain a target rank are sorted. Null values are ignored.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.expressions import (
    to_agg_columns,
    as_column,
    double_sql,
    to_column_map,
    over,
    quoted,
)
from panelcast.operators.joins import null_safe_join
from panelcast.operators.lookup import LookupTable
from panelcast.operators.ranking import slice_counts
from panelcast.operators.skew import SLICE, GroupSizes, plan_group_slices
from panelcast.sources.scratch import materialize


def with_quantiles(
    df: DataFrame,
    by: Sequence[str],
    value: str,
    quantiles: Mapping[str, float],
    *,
    sizes: GroupSizes | None = None,
    is_wide: bool = False,
    row_id: str | None = None,
) -> DataFrame:
    """Add the named per-group quantiles of ``value`` to every row. ``by`` must not be empty.

    Large groups require a separate pass over the values before the quantiles are joined back. If
    the ``sizes`` of its input are provided, ``df`` is materialised for that pass. With ``is_wide``,
    only the key and value columns are materialised, so the others are not persisted to disk.

    If a unique ``row_id`` is provided, each row with a null key is treated as its own group.
    """
    _validate_quantiles(quantiles)
    df = df.drop(*quantiles)
    is_singleton = F.lit(bool(row_id)) & F.expr(
        " OR ".join(f"{quoted(key)} IS NULL" for key in by)
    )
    if not (sizes or GroupSizes(df)).has_large(by, count_nulls=not row_id):
        partition_keys = (
            [*by, F.when(is_singleton, as_column(row_id))] if row_id else by
        )
        quantile_array = F.expr(_percentile_sql(value, quantiles)).over(
            Window.partitionBy(*partition_keys)
        )
        return _unpack_quantiles(df.withColumn("_quantiles", quantile_array), quantiles)

    if is_wide:
        values = materialize(df.select(*by, value))
    else:
        df = values = df if sizes is None else materialize(df)
    # A single-row group's quantiles equal its value. Excluding those groups keeps the lookup
    # table small, even for intraday feeds.
    quantiles_df = group_quantiles(
        values.filter(~is_singleton), by, value, quantiles, min_rows=2
    )
    lookup = LookupTable.store(quantiles_df, by)
    joined = lookup.attach(
        df, by, {name: name for name in quantiles}, keys_as_in=values
    )
    return joined.withColumns({name: F.coalesce(name, value) for name in quantiles})


def group_quantiles(
    df: DataFrame,
    by: Sequence[str],
    value: str,
    quantiles: Mapping[str, float],
    *,
    sizes: GroupSizes | None = None,
    min_rows: int = 1,
) -> DataFrame:
    """Return one row of quantiles per group with a non-null value and at least ``min_rows`` rows."""
    _validate_quantiles(quantiles)
    df, slice_plan = plan_group_slices(df.select(*by, value), by, [value], sizes)
    unsliced = df if slice_plan is None else slice_plan.uncut(df)
    if min_rows > 1:
        # Counting first is far cheaper than initialising a percentile buffer for every tiny group.
        counted = unsliced.withColumn(
            "_n_rows", F.count("*").over(Window.partitionBy(*by))
        )
        unsliced = counted.filter(F.col("_n_rows") >= min_rows)
    aggregated = unsliced.groupBy(*by).agg(
        *to_agg_columns(_quantiles=_percentile_sql(value, quantiles))
    )
    unsliced_quantiles = _unpack_quantiles(
        aggregated.filter("_quantiles IS NOT NULL"), quantiles
    )
    if slice_plan is None:
        return unsliced_quantiles
    return unsliced_quantiles.unionByName(
        _quantiles_of_slices(slice_plan.assign(df), by, value, quantiles)
    )


def _validate_quantiles(quantiles: Mapping[str, float]) -> None:
    if not all(0 <= q <= 1 for q in quantiles.values()):
        raise ValueError(f"Quantiles must lie in [0, 1]: {sorted(quantiles.values())}")


def _percentile_sql(value: str, quantiles: Mapping[str, float]) -> str:
    return f"percentile({quoted(value)}, array({', '.join(map(double_sql, quantiles.values()))}))"


def _unpack_quantiles(df: DataFrame, quantiles: Mapping[str, float]) -> DataFrame:
    quantile_exprs = {
        name: f"_quantiles[{index}]" for index, name in enumerate(quantiles)
    }
    return df.withColumns(to_column_map(**quantile_exprs)).drop("_quantiles")


def _quantiles_of_slices(
    sliced: DataFrame, by: Sequence[str], value: str, quantiles: Mapping[str, float]
) -> DataFrame:
    values = sliced.select(*by, SLICE, value).dropna(subset=value)
    contains_target_rank = " OR ".join(
        f"(_n_before <= ceil({index}) AND floor({index}) < _n_before + _n_slice)"
        for index in map(_quantile_index_sql, quantiles.values())
    )
    target_slices = slice_counts(values, by).filter(contains_target_rank)
    n_before = (
        f"_n_before + sum(_n_copies) {over([*by, SLICE], quoted(value))} - _n_copies"
    )
    ranked = (
        null_safe_join(values, F.broadcast(target_slices), [SLICE], "inner")
        .groupBy(*by, SLICE, "_n_before", "_n_group", value)
        .agg(F.count("*").alias("_n_copies"))
        .withColumn("_n_before", F.expr(n_before))
    )
    bounds = ranked.groupBy(*by, "_n_group").agg(
        *to_agg_columns(**_quantile_bound_aggregates(value, quantiles))
    )
    return bounds.withColumns(_interpolate_quantiles(quantiles)).select(*by, *quantiles)


def _quantile_index_sql(q: float) -> str:
    """Return SQL for a quantile's zero-based fractional index in its group's sorted values."""
    return f"({double_sql(q)} * (_n_group - 1))"


def _quantile_bound_aggregates(
    value: str, quantiles: Mapping[str, float]
) -> dict[str, str]:
    """Build aggregates for the values at the floor and ceiling of each quantile's index."""
    return {
        f"_{bound}_{name}": f"max(if(_n_before <= {bound}({_quantile_index_sql(q)}), {quoted(value)}, NULL))"
        for name, q in quantiles.items()
        for bound in ("floor", "ceil")
    }


def _interpolate_quantiles(quantiles: Mapping[str, float]) -> dict[str, Column]:
    columns = {}
    for name, q in quantiles.items():
        lower = quoted(f"_floor_{name}")
        upper = quoted(f"_ceil_{name}")
        fraction = f"({_quantile_index_sql(q)} - floor({_quantile_index_sql(q)}))"
        interpolated = f"(1 - {fraction}) * {lower} + {fraction} * {upper}"
        # Clamp because interpolating between equal values can introduce floating-point error.
        columns[name] = F.expr(f"least(greatest({interpolated}, {lower}), {upper})")
    return columns
