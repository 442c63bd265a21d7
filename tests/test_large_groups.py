"""Tests comparing skew-aware operators with pandas on data with a hot key and a dominant value."""

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from panelcast.functions.expressions import with_sql_columns
from panelcast.operators.lookup import LookupTable
from panelcast.operators.quantiles import group_quantiles, with_quantiles
from panelcast.operators.ranking import (
    MAXIMUM,
    PRODUCT,
    SUM,
    top_n_per_group,
    slice_counts,
    sort_with_index,
    with_average_rank,
    with_running_aggregate,
)
from panelcast.operators.series import apply_series_step
from panelcast.operators.skew import SAMPLE_PER_SLICE, SLICE, GroupSizes, nulls_last
from panelcast.sources.files import write_parquet
from tests.helpers import column, create_df, physical_plan

pytestmark = pytest.mark.usefixtures("as_if_huge")


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(3)
    groups = ["hot"] * 1500 + [None] * 400 + [f"small{i % 40}" for i in range(600)]
    rng.shuffle(groups)
    records = [
        (
            row_id,
            group,
            1.0 if rng.random() < 1 / 3 else round(rng.uniform(0.9, 1.1), 4),
        )
        for row_id, group in enumerate(groups)
    ]
    return create_df(spark, "id long, name string, value double", records)


def group_values_by_name(df):
    return df.toPandas().sort_values("id").groupby("name", dropna=False)["value"]


def test_only_large_groups_are_split_into_balanced_ordered_slices(rows):
    sliced_pdf = GroupSizes(rows).cuts(rows, ["name"], ["id"]).assign(rows).toPandas()
    large_groups = sliced_pdf.dropna(subset=SLICE).sort_values("id")
    assert set(large_groups["name"]) == {"hot", None}
    assert (
        large_groups.groupby(["name", SLICE], dropna=False)
        .size()
        .between(SAMPLE_PER_SLICE, 200)
        .all()
    )
    assert large_groups.groupby("name", dropna=False)[
        SLICE
    ].is_monotonic_increasing.all()


@pytest.mark.parametrize("isolate_ties", [False, True])
def test_slice_ids_are_unique_across_groups(rows, isolate_ties):
    sliced_df = (
        GroupSizes(rows)
        .cuts(rows, ["name"], ["id"])
        .assign(rows, isolate_ties=isolate_ties)
    )
    group_slices = (
        sliced_df.dropna(subset=SLICE).select("name", SLICE).distinct().toPandas()
    )
    assert group_slices[SLICE].is_unique and set(group_slices["name"]) == {"hot", None}
    assert {dtype for _, dtype in slice_counts(sliced_df, ["name"]).dtypes} == {
        "int",
        "bigint",
    }


@pytest.mark.parametrize(("lookback", "lookahead"), [(20, 1), (0, 1), (0, 3), (32, 0)])
def test_lag_and_lead_cross_slice_boundaries_within_one_date(rows, lookback, lookahead):
    def add_lag_and_lead(df, series):
        shifts = {
            "back": series.shifted("id", -lookback),
            "ahead": series.shifted("id", lookahead),
        }
        return with_sql_columns(df, shifts)

    panel_df = rows.selectExpr("id", "name AS stock_code", "DATE '2020-01-01' AS date")
    result = apply_series_step(
        panel_df,
        add_lag_and_lead,
        tiebreak="id",
        lookback=lookback,
        lookahead=lookahead,
    )
    result = result.toPandas().sort_values("id")
    ids = result.groupby("stock_code", dropna=False)["id"]
    assert list(result["id"]) == list(range(2500))
    assert list(result["back"].fillna(-1)) == list(ids.shift(lookback).fillna(-1))
    assert list(result["ahead"].fillna(-1)) == list(ids.shift(-lookahead).fillna(-1))


@pytest.mark.parametrize(
    ("accumulator", "method"),
    [(SUM, "cumsum"), (PRODUCT, "cumprod"), (MAXIMUM, "cummax")],
)
def test_running_aggregates_match_pandas(rows, accumulator, method):
    result = with_running_aggregate(
        rows, ["name"], ["id"], accumulator, {"so_far": F.col("value")}
    )
    assert column(result, "so_far", "id") == pytest.approx(
        list(group_values_by_name(rows).transform(method))
    )


def test_average_ranks_match_pandas_with_many_ties(rows):
    result = with_average_rank(rows, ["name"], "value", "rank")
    assert column(result, "rank", "id") == list(group_values_by_name(rows).rank())


@pytest.mark.parametrize("is_wide", [False, True])
def test_with_quantiles_adds_group_quantiles_to_every_row(rows, is_wide):
    df_with_nulls = rows.withColumn(
        "value", F.expr("if(id < 900 OR name IS NULL, NULL, value)")
    )
    # Add single-row groups (one null, one non-null) and a two-row group with one null value.
    group_expr = "CASE WHEN id IN (5, 905) THEN string(id) WHEN id IN (6, 906) THEN 'pair' ELSE name END"
    df_with_nulls = df_with_nulls.withColumn("name", F.expr(group_expr))
    quantiles = {"lowest": 0, "tenth": 0.1, "median": 0.5, "upper": 0.87, "highest": 1}
    result = with_quantiles(
        df_with_nulls, ["name"], "value", quantiles, is_wide=is_wide
    )
    result = result.toPandas().sort_values("id")
    for name, q in quantiles.items():
        expected = group_values_by_name(df_with_nulls).transform("quantile", q)
        assert list(result[name]) == pytest.approx(
            list(expected), rel=1e-12, nan_ok=True
        )


def test_quantile_interpolates_across_slice_boundary(spark):
    df = spark.range(400).selectExpr("double(id) AS value")
    first_boundary = GroupSizes(df).cuts(df, [], ["value"]).lists.first()[0][0]
    result = group_quantiles(df, [], "value", {"between": (first_boundary - 0.5) / 399})
    assert column(result, "between") == pytest.approx([first_boundary - 0.5])


def test_sorted_output_has_contiguous_index_in_filename_order(rows, tmp_path):
    write_parquet(
        sort_with_index(rows, [*nulls_last("name"), "id"], "place"), tmp_path / "sorted"
    )
    files = sorted((tmp_path / "sorted").glob("part-*"))
    written = pd.concat(map(pd.read_parquet, files))
    assert len(files) > 8
    assert list(written["place"]) == list(range(2500))
    assert list(written["id"]) == list(
        rows.toPandas().sort_values(["name", "id"])["id"]
    )


def test_non_broadcast_lookup_preserves_all_rows(spark, rows):
    codes = {"hot": 1, None: 2, "small3": 3}
    lookup = LookupTable.store(
        create_df(spark, "key string, code int", codes.items()), ["key"]
    )
    result = lookup.attach(rows, ["name"], {"found": "code"})
    assert column(result, "found", "id") == [
        codes.get(name) for name in column(rows, "name", "id")
    ]


def test_top_n_per_group_applies_partial_limit_before_shuffle(rows):
    assert "Partial" in physical_plan(
        top_n_per_group(rows, ["name"], ["id"], 10, "rank")
    )
