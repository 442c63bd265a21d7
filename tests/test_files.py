"""Tests for file readers, writers and the preparation job's outputs."""

import math
from types import SimpleNamespace

import pandas as pd
import pytest
from pyspark.errors import SparkRuntimeException

from panelcast.operators.splits import TimeSplit
from panelcast.plans.prepare import prepare_dataset
from panelcast.sources import filesystem
from panelcast.sources.files import read_table, write_csv, write_predictions
from panelcast.sources.scratch import checkpoint_folder, materialize, short_lived_tables
from tests.helpers import column, create_df, read_stored_table


def test_missing_input_path_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        prepare_dataset(spark, tmp_path / "absent", save=False)


def test_csv_round_trip_preserves_text(spark, tmp_path):
    # Synthetic strings covering CSV edge cases.
    texts = [
        "007",
        " a ",
        'say "hi", twice',
        "two\nlines",
        "a\r\nb",
        "back\\",
        "#1",
        "储",
        None,
    ]
    df = create_df(
        spark, "id string, text string", [(str(n), t) for n, t in enumerate(texts)]
    )
    write_csv(df, tmp_path / "export")
    assert column(read_table(spark, tmp_path / "export", "csv"), "text", "id") == texts


def test_rerun_overwrites_outputs_and_empty_splits_are_readable(
    spark, tiny_market, tmp_path
):
    feed_path = f"{tiny_market}/price_bars.parquet"
    prepare_dataset(
        spark, feed_path, str(tmp_path), row_id="bar_id", keep_incomplete=True
    )
    train_only_split = TimeSplit("2030-01-01", "2030-01-01")
    dataset = prepare_dataset(
        spark, feed_path, str(tmp_path), row_id="bar_id", split=train_only_split
    )

    n_complete = dataset.sizes["features"]
    assert 0 < n_complete < read_stored_table(tiny_market, "price_bars").num_rows
    assert dataset.sizes == {
        "features": n_complete,
        "train": n_complete,
        "valid": 0,
        "test": 0,
    }
    for name, output in dataset.outputs.items():
        assert output.path == str(tmp_path / name)
        assert pd.read_parquet(output.path).shape == (dataset.sizes[name], 25)


def test_unparseable_date_raises_unless_quarantined(spark, tmp_path):
    feed_path = tmp_path / "feed.csv"
    output_dir = tmp_path / "dataset"
    feed_path.write_text(
        "trade_date,symbol,close,volume\n2020/01/02,007,1,1\nsoon,007,2,2\n"
    )
    options = {"file_format": "csv", "keep_incomplete": True}
    with pytest.raises(SparkRuntimeException, match="soon"):
        prepare_dataset(spark, feed_path, str(output_dir), **options)
    assert not output_dir.exists()

    dataset = prepare_dataset(
        spark, feed_path, str(output_dir), quarantine_dir=tmp_path / "bad", **options
    )
    assert column(dataset.features, "stock_code") == ["007"]
    assert list(pd.read_parquet(tmp_path / "bad")["trade_date"]) == ["soon"]


def test_write_predictions_adds_sequential_index_and_overwrites_output(spark, tmp_path):
    df = spark.range(2000).selectExpr("-7 * id AS key", "int(id < 100) AS class")
    write_predictions(df, "key", "class", tmp_path / "out")
    write_predictions(df.filter("key > -7000"), "key", "class", tmp_path / "out")
    written = pd.concat(map(pd.read_csv, sorted((tmp_path / "out").glob("part-*"))))
    assert written.to_dict("list") == {
        "Index": [*range(1000)],
        "Prediction": [0] * 900 + [1] * 100,
    }


def test_write_csv_overwrites_partial_output_but_not_unrelated_files(spark, tmp_path):
    (tmp_path / "part-00000.csv").write_text("id\n9\n")
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        write_csv(spark.range(1), tmp_path)
    assert (tmp_path / "notes.txt").read_text() == "keep me"

    (tmp_path / "notes.txt").unlink()
    write_csv(spark.range(1), tmp_path)
    assert column(read_table(spark, tmp_path, "csv"), "id") == ["0"]


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files
    assert all(spark.conf.get("spark.checkpoint.dir") in path for path in files)


def test_only_short_lived_tables_are_deleted_on_context_exit(spark):
    long_lived_df = materialize(spark.range(3))
    with short_lived_tables():
        files = materialize(long_lived_df).inputFiles()
        assert all(filesystem.exists(spark, path) for path in files)
    assert files
    assert not any(filesystem.exists(spark, path) for path in files)
    assert long_lived_df.count() == 3


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))
