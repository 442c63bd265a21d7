"""Streaming results match batch results despite late data and a mid-stream restart."""

import pyarrow.parquet as pq

from panelcast.functions.scores import threshold_label
from panelcast.operators.classification import confusion_counts
from panelcast.operators.features import with_trailing_features
from panelcast.operators.labels import label_beats_median
from panelcast.plans.scoring import score_requests
from panelcast.queries import evaluation, tables
from panelcast.sources.files import read_table
from panelcast.sources.revisions import PartitionLayout
from panelcast.streaming.batches import read_file_stream
from panelcast.streaming.panel import PanelLabelStream, TrailingFeatureStream
from panelcast.streaming.scores import BlendStream, DailyMetricsStream
from tests.helpers import assert_same_rows, stop_before_marking, read_stored_table

NARROW_RANGE_LAYOUT = PartitionLayout(id_span=50, id_ranges=8)


def arrivals(spark, data_dir, table_name, folder, *, reverse=False):
    """Replay a table as a stream of three micro-batches, with rows out of event-time order."""
    table = read_stored_table(data_dir, table_name)
    folder = folder / table_name
    folder.mkdir()
    batch_size = table.num_rows // 3 + 1
    for index, offset in enumerate(
        sorted(range(0, table.num_rows, batch_size), reverse=reverse)
    ):
        pq.write_table(table.slice(offset, batch_size), folder / f"{index}.parquet")
    schema = tables.table(spark, data_dir, table_name).schema
    return read_file_stream(spark, folder, schema, files_per_batch=1)


def run_with_restart(start_query, batch_path):
    with stop_before_marking(batch_path):
        start_query().awaitTermination()
    start_query().awaitTermination()


def test_trailing_features(spark, odd_market, tmp_path):
    job = TrailingFeatureStream(spark, str(tmp_path / "out"), "bar_id")
    assert job.read() is None
    bars_stream = arrivals(spark, odd_market, "price_bars", tmp_path)
    run_with_restart(lambda: job.start(bars_stream), "delivery=1")

    valid_df = tables.bars(spark, odd_market).dropna(subset=["date", "stock_code"])
    assert_same_rows(
        job.read(),
        with_trailing_features(valid_df, "bar_id").select(job.read().columns),
    )


def test_labels(spark, odd_market, tmp_path):
    job = PanelLabelStream(spark, str(tmp_path / "out"), "row_id")
    panel_stream = arrivals(spark, odd_market, "stock_panel", tmp_path)
    run_with_restart(lambda: job.start(panel_stream), "delivery=1")

    valid_df = tables.panel(spark, odd_market).dropna(subset=["date", "stock_code"])
    expected_df = label_beats_median(valid_df, "row_id").dropna(subset="future_ret")
    assert_same_rows(job.read(), expected_df.select(job.read().columns))


def test_blends_scores_regardless_of_arrival_order(spark, odd_market, tmp_path):
    job = BlendStream(
        spark, str(tmp_path / "out"), "row_id", layout=NARROW_RANGE_LAYOUT
    )
    scores_stream = arrivals(spark, odd_market, "model_scores", tmp_path)
    logits_stream = arrivals(spark, odd_market, "member_logits", tmp_path, reverse=True)
    run_with_restart(
        lambda: job.start(scores_stream, logits_stream), "blended/delivery=1"
    )
    assert_same_rows(job.read(), evaluation.blend_scores(spark, odd_market))


def test_daily_metrics(spark, odd_market, tmp_path):
    job = DailyMetricsStream(
        spark, str(tmp_path / "out"), "row_id", NARROW_RANGE_LAYOUT
    )
    labels_df = tables.labeled_panel(spark, odd_market)
    scores_stream = arrivals(spark, odd_market, "model_scores", tmp_path)
    run_with_restart(
        lambda: job.start(scores_stream, "tree_prob", labels_df), "delivery=1"
    )

    scored_df = labels_df.join(
        tables.table(spark, odd_market, "model_scores"), "row_id"
    )
    scored_df = scored_df.withColumn("guess", threshold_label("tree_prob"))
    valid_df = scored_df.dropna(subset=["date", "future_ret", "guess"])
    assert_same_rows(job.read(), confusion_counts(valid_df, "guess", by=["date"]))
