"""Tests for incremental tables under out-of-order, replayed and interrupted batches."""

import datetime as dt

import pandas as pd
import pytest

from panelcast.columns import DERIVED_COLUMNS
from panelcast.operators.features import (
    LOOKBACK,
    build_features,
    trailing_features,
    with_trailing_features,
)
from panelcast.operators.normalize import normalize_panel
from panelcast.plans.maintenance import FeatureStore
from panelcast.queries.preparation_sql import MERGED_PANEL
from panelcast.queries.tables_sql import DERIVED_COLUMNS_SQL, with_features
from panelcast.sources.files import read_table
from panelcast.sources.panel_table import PanelTable
from panelcast.sources.revisions import IncrementalTable, PartitionLayout
from tests.helpers import (
    LARGE_DATA_CONFIG,
    assert_same_rows,
    column,
    create_df,
    run_sql,
    settings,
    stop_before_marking,
)

BAR_SCHEMA = (
    "id long, stock_code string, date timestamp_ntz, close double, volume double"
)


def test_upserts_are_idempotent_and_compact_only_partitions_over_max_deltas(
    spark, tmp_path
):
    table = IncrementalTable(spark, str(tmp_path), "key div 100", ["key"], max_deltas=2)
    expected = {}
    for batch in range(5):
        rows = {batch: "new", batch // 2: f"revised by {batch}"} | (
            {} if batch else {100: ""}
        )
        for _ in range(2):
            table.write(batch, create_df(spark, "key int, value string", rows.items()))
        expected |= rows
        assert sorted(map(tuple, table.read().collect())) == sorted(expected.items())
    live_folders = [
        "delivery=0/part=1",
        "delivery=3/_merged/part=0",
        "delivery=4/part=0",
    ]
    assert table.live_folders() == [f"{tmp_path}/{folder}" for folder in live_folders]
    assert len(pd.read_parquet(tmp_path / live_folders[1])) == 4
    assert table.read(before=0) is None
    assert table.read(only=[7]).collect() == []
    with pytest.raises(ValueError, match="another layout"):
        IncrementalTable(spark, str(tmp_path), "key div 10").read()


def test_append_only_table_applies_compaction_and_retention(spark, tmp_path):
    table = IncrementalTable(
        spark, str(tmp_path), "id % 2", retain="id % 2 = 0", max_deltas=1
    )
    for batch in range(3):
        table.write(batch, spark.range(2 * batch, 2 * batch + 2))
    assert column(table.read(), "id", "id") == [0, 2, 4]
    assert len(table.live_folders()) == 1


def test_sparse_updates_touch_only_nearby_rows_and_partitions(spark, tmp_path):
    days = [
        dt.datetime(1990, 1, 1) + dt.timedelta(n + 3000 * (n >= 2010))
        for n in range(10_001)
    ]
    history = [(n, "A", day, 100.0 + n % 7, 1.0) for n, day in enumerate(days)]
    table = PanelTable(spark, str(tmp_path), "id", PartitionLayout(period_days=1000))
    input_counts = []

    def compute_features(df, series):
        input_counts.append(df.count())
        return trailing_features(df, series)

    def write_batch(batch, rows):
        changes = normalize_panel(create_df(spark, BAR_SCHEMA, rows))
        table.rows.write(
            batch, table.revised_series(batch, changes, compute_features, LOOKBACK, 0)
        )

    write_batch(0, history[:-1])
    # Corrupt the files far from both changes so the update fails unless they are pruned.
    pruned = [
        file
        for part in (14, 15, 32, 33)
        for file in tmp_path.glob(f"d*/part={part}/part*")
    ]
    contents = [file.read_bytes() for file in pruned]
    for file in pruned:
        file.write_bytes(b"unreadable")
    history[2000] = (2000, "A", days[2000], 7.0, 1.0)
    write_batch(1, [history[2000], history[-1]])
    for file, content in zip(pruned, contents, strict=True):
        file.write_bytes(content)

    assert len(pruned) == 2
    assert input_counts == [10_000, 41 + 21]
    assert len(pd.read_parquet(tmp_path / "delivery=1")) == 21 + 1
    assert len(list(tmp_path.glob("delivery=1/part=*"))) == 3
    rebuilt = with_trailing_features(
        normalize_panel(create_df(spark, BAR_SCHEMA, history)), "id"
    )
    assert_same_rows(table.rows.read(), rebuilt)


def test_features_match_rebuild_after_failed_and_out_of_order_batches(
    spark, odd_market, tmp_path
):
    updates = read_table(spark, f"{odd_market}/panel_updates.parquet")
    store = FeatureStore(spark, str(tmp_path))
    store.load(read_table(spark, f"{odd_market}/stock_panel.parquet"), "row_id")
    n_loaded = store.read().count()
    with stop_before_marking("rows/delivery=1"):
        store.update(updates, "update_id")
    assert store.read().count() == n_loaded

    store.update(updates.filter("update_id > 4000"), "update_id")
    with settings(spark, LARGE_DATA_CONFIG):
        store.update(updates.filter("update_id < 8000"), "update_id")

    rebuild_sql = with_features(f"({MERGED_PANEL})", "source_id")
    expected = run_sql(
        f"SELECT stock_code, date, source_id, {DERIVED_COLUMNS_SQL} FROM {rebuild_sql}",
        odd_market,
    )
    assert_same_rows(store.read().select(*expected.column_names), expected)
    null_key_sql = """SELECT 'panel' AS source, row_id AS source_id FROM stock_panel WHERE {0}
                 UNION SELECT 'update', update_id FROM panel_updates WHERE {0}"""
    expected = run_sql(
        null_key_sql.format("date IS NULL OR stock_code IS NULL"), odd_market
    )
    assert_same_rows(store.quarantined().select("source", "source_id"), expected)


def test_correction_rewrites_only_affected_rows(spark, tmp_path):
    days = [dt.datetime(2020, 1, 1) + dt.timedelta(days=n) for n in range(90)]
    rows = [
        (n, code, day, 100.0 + n, 1.0) for code in "AB" for n, day in enumerate(days)
    ]
    store = FeatureStore(spark, str(tmp_path))
    store.load(create_df(spark, BAR_SCHEMA, rows), "id")
    store.update(create_df(spark, BAR_SCHEMA, [(1, "A", days[40], 7.0, 1.0)]), "id")

    rewritten = pd.read_parquet(tmp_path / "rows" / "delivery=1").sort_values("date")
    assert rewritten.notna().all(axis=None)
    dates = rewritten.groupby("stock_code")["date"].agg(list)
    assert dates.to_dict() == {"A": days[39:61], "B": days[39:41]}


def test_median_change_relabels_large_cross_section_without_rewrite(spark, tmp_path):
    days = [dt.datetime(2020, 1, 1) + dt.timedelta(days=n) for n in range(3)]
    rows = {
        (code, n): (n, f"S{code}", day, 100.0 + n * code, 1.0)
        for code in range(100)
        for n, day in enumerate(days)
    }
    store = FeatureStore(spark, str(tmp_path))
    store.load(create_df(spark, BAR_SCHEMA, rows.values()), "id")

    def assert_matches_rebuild():
        rebuilt = build_features(
            normalize_panel(create_df(spark, BAR_SCHEMA, rows.values())), "id"
        )
        columns = ["stock_code", "date", *DERIVED_COLUMNS]
        assert_same_rows(store.read().select(*columns), rebuilt.select(*columns))

    with stop_before_marking("rows/delivery=1"):
        store.update(
            create_df(spark, BAR_SCHEMA, [(1, "S0", days[1], 900.0, 1.0)]), "id"
        )
    assert_matches_rebuild()

    rows[99, 1] = (2, "S99", days[1], 7.0, 1.0)
    store.update(create_df(spark, BAR_SCHEMA, [rows[99, 1]]), "id")
    assert set(pd.read_parquet(tmp_path / "rows" / "delivery=1")["stock_code"]) == {
        "S99"
    }
    assert_matches_rebuild()

    null_closes = {
        (code, 2): (3 + code, f"S{code}", days[2], None, 1.0) for code in range(100)
    }
    rows |= null_closes
    store.update(create_df(spark, BAR_SCHEMA, null_closes.values()), "id")
    assert_matches_rebuild()
