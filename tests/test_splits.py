"""Tests for time-based splits, stratified splits and class weights."""

import datetime as dt
import math

import pytest

from panelcast.operators.splits import TimeSplit, class_weights, stratified_holdout
from panelcast.sources.files import read_table
from tests.helpers import column, create_df, settings


def test_boundary_row_is_assigned_to_later_split(spark):
    dates = [
        dt.datetime(2020, 12, 31, 23, 59),
        dt.datetime(2021, 1, 1),
        dt.datetime(2022, 1, 1),
    ]
    panel = create_df(spark, "date timestamp_ntz", [(date,) for date in (*dates, None)])
    splits = TimeSplit().cut(panel).values()
    assert [column(df, "date") for df in splits] == [[date] for date in dates]
    assert column(TimeSplit().assign(panel), "split", "date") == [
        "train",
        "valid",
        "test",
    ]


def test_reversed_bounds_are_rejected():
    with pytest.raises(ValueError, match="lies after"):
        TimeSplit("2022-01-01", dt.date(2021, 1, 1))


def test_holdout_depends_on_seed_but_not_partitioning(spark, odd_market):
    def assign_subsets(df, **options):
        split_df = stratified_holdout(df, "survived", "sample_id", **options)
        return column(split_df, "subset", "sample_id")

    df = read_table(spark, f"{odd_market}/labeled_train.parquet")
    baseline = assign_subsets(df)
    with settings(spark, {"spark.sql.shuffle.partitions": 3}):
        assert assign_subsets(df.repartition(5)) == baseline
    assert assign_subsets(df, seed=1) != baseline


def test_class_weights_balance_classes(spark):
    df = create_df(spark, "y int", [(0,)] * 8 + [(1,)] * 2 + [(None,), (5,)])
    assert column(class_weights(df, "y"), "weight", "y") == [0.625, 2.5]
    assert column(class_weights(df.filter("y = 1"), "y"), "weight") == [1]
