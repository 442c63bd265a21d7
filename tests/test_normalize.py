"""Tests for column name normalization, strict date parsing and lenient numeric casts."""

import datetime as dt
import math

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException

from panelcast.operators.normalize import (
    EPOCH_NANOS,
    has_unparseable_date,
    normalize_panel,
)
from panelcast.plans.prepare import load_panel
from tests.helpers import assert_same_rows, column, create_df, settings

DAY = dt.datetime(2020, 1, 2)
STRING_PANEL_SCHEMA = "date string, stock_code string, close string, volume string"


def test_prefixed_fields_and_key_aliases_get_canonical_names(spark):
    schema = "datetime timestamp_ntz, instrument string, `$close` double, `$volume` long, `$$x` int"
    raw = create_df(spark, schema, [(DAY, "SH600001", 1.1, 1000, 7)])
    assert normalize_panel(raw).first().asDict() == {
        "date": DAY,
        "stock_code": "SH600001",
        "close": 1.1,
        "volume": 1000.0,
        "$x": 7,
        "turnover": 1000.0,
        "market": "SH",
        "industry": "unknown",
        "size_group": "unknown",
    }


def test_only_highest_priority_alias_is_renamed(spark):
    schema = (
        "time string, trade_date date, ticker string, code int, close int, volume int"
    )
    row = normalize_panel(
        create_df(spark, schema, [("15:00", DAY.date(), "ACME", 17, 1, 2)])
    ).first()
    assert (row.date, row.stock_code, row.time, row.ticker) == (
        DAY,
        "17",
        "15:00",
        "ACME",
    )


def test_missing_column_check_is_case_sensitive_and_sorts_names(spark):
    with pytest.raises(ValueError, match=r"\['close', 'stock_code', 'volume'\]"):
        normalize_panel(create_df(spark, "date date, Close double", []))


def test_column_collision_after_prefix_removal_is_rejected(spark):
    with pytest.raises(ValueError, match="close"):
        normalize_panel(create_df(spark, f"{STRING_PANEL_SCHEMA}, `$close` double", []))


def test_turnover_falls_back_to_amount_only_when_column_is_missing(spark):
    quote = ("20200102", "A", "1", "2")
    raw = create_df(
        spark,
        f"{STRING_PANEL_SCHEMA}, amount double, turnover double",
        [(*quote, 3.0, math.nan)],
    )
    assert normalize_panel(raw).first().turnover is None
    assert normalize_panel(raw.drop("turnover")).first().turnover == 3


def test_invalid_date_raises_and_blank_date_becomes_null(spark):
    blank_date_df = create_df(spark, STRING_PANEL_SCHEMA, [(" ", "A", "x", "1")])
    assert normalize_panel(blank_date_df).select("date", "close").first() == (
        None,
        None,
    )
    with pytest.raises(SparkRuntimeException, match="2021-02-30"):
        normalize_panel(
            create_df(spark, STRING_PANEL_SCHEMA, [("2021-02-30", "A", "1", "1")])
        ).collect()


def test_date_format_preserves_time_in_session_dst_gap(spark):
    raw = create_df(
        spark,
        STRING_PANEL_SCHEMA,
        [("14.03.2021 02:30", "A", "1", "1"), ("soon", "A", "1", "1")],
    )
    pattern = "dd.MM.yyyy HH:mm"
    panel = normalize_panel(
        raw.filter(~has_unparseable_date(raw, pattern)), date_format=pattern
    )
    assert column(panel, "date") == [dt.datetime(2021, 3, 14, 2, 30)]


def test_integer_dates_parse_as_yyyymmdd_not_epoch_seconds(spark):
    raw = create_df(
        spark, "date int, code string, close int, volume int", [(20200102, "A", 1, 1)]
    )
    assert normalize_panel(raw).first().date == DAY


def test_reads_parquet_with_nanosecond_timestamps(spark, tmp_path):
    timestamps = pa.array([DAY], pa.timestamp("ns"))
    quote = {"date": timestamps, "code": ["A"], "close": [1], "volume": [1]}
    pq.write_table(pa.table(quote), tmp_path / "feed.parquet")
    with settings(spark, {"spark.sql.legacy.parquet.nanosAsLong": True}):
        panel = load_panel(spark, tmp_path / "feed.parquet", date_format=EPOCH_NANOS)
        assert panel.first().date == DAY


def test_normalization_is_idempotent(spark, odd_market):
    normalized = load_panel(spark, f"{odd_market}/price_bars.parquet")
    assert_same_rows(normalize_panel(normalized), normalized)
