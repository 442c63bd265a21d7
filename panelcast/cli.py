"""Command-line entry points for the jobs. Spark itself is configured by ``spark-submit``."""

from __future__ import annotations

import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from panelcast.columns import DATE, SCORE, STOCK
from panelcast.functions.scores import TREE_WEIGHT
from panelcast.models.neural import NeuralSettings
from panelcast.models.trees import BoostingSettings
from panelcast.models.tuning import BOOSTED_GRID, FOREST_GRID
from panelcast.operators.blending import TREE_PROB
from panelcast.operators.labels import label_beats_median
from panelcast.operators.normalize import EPOCH_NANOS
from panelcast.operators.requests import REQUEST_SCHEMA
from panelcast.operators.selection import TOP_QUANTILE
from panelcast.operators.splits import DEFAULT_SPLIT, TimeSplit
from panelcast.plans.experiment import run_experiment
from panelcast.plans.maintenance import FeatureStore, PanelStore
from panelcast.plans.prepare import load_panel, prepare_dataset
from panelcast.plans.research import run_research
from panelcast.plans.scoring import pick_stocks, score_feed, score_requests
from panelcast.plans.study import ModelSettings
from panelcast.plans.training import train_ensemble, train_from_feed, train_from_splits
from panelcast.session import start_session
from panelcast.sources.files import read_table
from panelcast.sources.revisions import PartitionLayout
from panelcast.streaming.batches import read_file_stream
from panelcast.streaming.panel import PanelLabelStream, TrailingFeatureStream
from panelcast.streaming.requests import ScoringStream
from panelcast.streaming.scores import BlendStream, DailyMetricsStream

Job = Callable[[SparkSession, Namespace], None]

_PARAM_GRIDS = {"boosted": BOOSTED_GRID, "forest": FOREST_GRID}
_PANEL_STREAMS = {"features": TrailingFeatureStream, "labels": PanelLabelStream}


def _split(args: Namespace) -> TimeSplit:
    return TimeSplit(args.train_end, args.valid_end)


def _feed_options(args: Namespace) -> dict[str, object]:
    return {
        "row_id": args.row_id,
        "file_format": args.format,
        "date_format": args.date_format,
        "quarantine_dir": args.quarantine_dir,
        "multi_line": not args.single_line,
    }


def _build_layout(args: Namespace) -> PartitionLayout:
    return PartitionLayout(args.period_days, args.stock_buckets, args.id_span)


def _study_options(args: Namespace) -> dict[str, object]:
    settings = ModelSettings(
        boosting=BoostingSettings(n_rounds=args.trees),
        neural=NeuralSettings(n_epochs=args.epochs),
    )
    return {**_feed_options(args), "split": _split(args), "settings": settings}


def _run_prepare(spark: SparkSession, args: Namespace) -> None:
    """Turn a raw price feed into feature, train, validation and test tables."""
    dataset = prepare_dataset(
        spark,
        args.feed,
        args.output_dir,
        split=_split(args),
        keep_incomplete=args.keep_incomplete,
        save=not args.no_save,
        **_feed_options(args),
    )
    dataset.summary().show()
    for name, output in dataset.outputs.items():
        print(f"{name}: {dataset.sizes[name]} rows in {output.path}")
    if args.head:
        dataset.head(args.head).show(args.head)


def _run_experiment(spark: SparkSession, args: Namespace) -> None:
    """Tune a tree classifier on labelled CSV files and write its test predictions."""
    grid = _PARAM_GRIDS[args.model].with_choices(**args.grid)
    experiment = run_experiment(
        spark,
        args.data_dir,
        args.target,
        args.output,
        grid=grid,
        key=args.key,
        n_folds=args.folds,
    )
    print(json.dumps(experiment.report, indent=2))


def _train(spark: SparkSession, args: Namespace) -> None:
    """Prepare a feed, then train and save boosted trees with their validation curve."""
    options = {"split": _split(args), "settings": BoostingSettings(n_rounds=args.trees)}
    train_from_feed(spark, args.feed, args.output_dir, **options, **_feed_options(args))


def _run_train_prepared(spark: SparkSession, args: Namespace) -> None:
    """Train and save boosted trees from the splits written by the prepare command."""
    settings = BoostingSettings(n_rounds=args.trees)
    train_from_splits(spark, args.dataset_dir, args.output_dir, settings)


def _run_ensemble(spark: SparkSession, args: Namespace) -> None:
    """Train, tune and save the tree and neural network ensemble."""
    train_ensemble(spark, args.panel, args.output_dir, **_study_options(args))
    read_table(spark, f"{args.output_dir}/metrics").show()


def _run_research(spark: SparkSession, args: Namespace) -> None:
    """Run or resume the full research pipeline."""
    run_research(spark, args.panel, args.output_dir, **_study_options(args)).show()


def _run_score(spark: SparkSession, args: Namespace) -> None:
    """Score a table of requests with a saved ensemble."""
    score_requests(spark, args.model_dir, args.requests, args.output_dir)


def _run_score_feed(spark: SparkSession, args: Namespace) -> None:
    """Score the full history of a raw feed with a saved ensemble."""
    score_feed(spark, args.model_dir, args.feed, args.output, **_feed_options(args))


def _run_picks(spark: SparkSession, args: Namespace) -> None:
    """Score a panel's latest date with a saved ensemble and flag the stocks to buy."""
    pick_stocks(
        spark,
        args.model_dir,
        args.panel,
        args.output_dir,
        q=args.quantile,
        **_feed_options(args),
    )


def _deliver(spark: SparkSession, args: Namespace) -> None:
    """Load a panel into a store, or merge updates into it."""
    store = (FeatureStore if args.features else PanelStore)(
        spark, args.store, _build_layout(args)
    )
    ingest = store.load if args.initial else store.update
    ingest(read_table(spark, args.rows), args.id)


def _run_stream_requests(spark: SparkSession, args: Namespace) -> None:
    """Score requests from a file stream."""
    requests = read_file_stream(spark, args.arrivals, REQUEST_SCHEMA)
    stream = ScoringStream(spark, args.output_dir, _build_layout(args))
    stream.start(requests, args.model_dir, interval=args.interval).awaitTermination()


def _run_stream_panel(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update features or labels from a file stream of panel rows."""
    updates = read_file_stream(spark, args.arrivals, args.schema)
    stream = _PANEL_STREAMS[args.keep](
        spark, args.output_dir, args.row_id, _build_layout(args)
    )
    stream.start(updates, interval=args.interval).awaitTermination()


def _run_stream_blend(spark: SparkSession, args: Namespace) -> None:
    """Blend tree scores and ensemble member logits from two file streams."""
    scores = read_file_stream(
        spark, args.scores, f"{args.row_id} bigint, {TREE_PROB} double"
    )
    logits = read_file_stream(
        spark, args.logits, f"{args.row_id} bigint, logits array<double>"
    )
    stream = BlendStream(
        spark, args.output_dir, args.row_id, args.weight, _build_layout(args)
    )
    stream.start(scores, logits, interval=args.interval).awaitTermination()


def _run_stream_metrics(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update daily accuracy and F1 from a file stream of scores."""
    scores = read_file_stream(
        spark, args.arrivals, f"{args.row_id} bigint, {args.score} double"
    )
    close_prices = load_panel(spark, args.panel).select(
        args.row_id, DATE, STOCK, "close"
    )
    labeled = label_beats_median(close_prices, args.row_id)
    stream = DailyMetricsStream(
        spark, args.output_dir, args.row_id, _build_layout(args)
    )
    stream.start(scores, args.score, labeled, interval=args.interval).awaitTermination()


def _add_split_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--train-end", default=DEFAULT_SPLIT.train_end, help="validation starts"
    )
    parser.add_argument(
        "--valid-end", default=DEFAULT_SPLIT.valid_end, help="testing starts"
    )


def _add_feed_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--row-id", help="column of unique integer ids, if the feed has one"
    )
    parser.add_argument(
        "--format", default="parquet", choices=["parquet", "orc", "csv"]
    )
    parser.add_argument(
        "--date-format", help=f"a Spark datetime pattern, or {EPOCH_NANOS}"
    )
    parser.add_argument(
        "--quarantine-dir", help="set unreadable dates aside instead of stopping"
    )
    single_line_help = "no CSV field holds a line break, so large files can be split"
    parser.add_argument("--single-line", action="store_true", help=single_line_help)


def _add_layout_options(parser: ArgumentParser) -> None:
    group = parser.add_argument_group(
        "partitions of the stored tables; keep them the same"
    )
    group.add_argument("--period-days", type=int, default=PartitionLayout.period_days)
    group.add_argument(
        "--stock-buckets", type=int, default=PartitionLayout.stock_buckets
    )
    group.add_argument("--id-span", type=int, default=PartitionLayout.id_span)


def _add_row_id_option(parser: ArgumentParser) -> None:
    parser.add_argument("--row-id", required=True, help="column of unique integer ids")


def _add_interval_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--interval", help="such as '1 minute'; without it, catch up and stop"
    )


def build_parser() -> ArgumentParser:
    """Build the CLI parser. The selected subcommand's handler is stored as ``job``."""
    parser = ArgumentParser(
        prog="panelcast", description="Stock-panel research on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, job: Job, *paths: str) -> ArgumentParser:
        command = subparsers.add_parser(name, help=job.__doc__, description=job.__doc__)
        command.set_defaults(job=job)
        for path in paths:
            command.add_argument(path)
        return command

    prepare = add_command("prepare", _run_prepare, "feed")
    output_group = prepare.add_mutually_exclusive_group(required=True)
    output_group.add_argument("--output-dir")
    output_group.add_argument(
        "--no-save", action="store_true", help="only report sizes"
    )
    prepare.add_argument("--keep-incomplete", action="store_true", help="drop no rows")
    prepare.add_argument("--head", type=int, default=5, help="rows to preview")

    experiment = add_command("experiment", _run_experiment, "data_dir", "output")
    experiment.add_argument("--target", required=True, help="column of 0/1 labels")
    experiment.add_argument(
        "--key", help="column of unique ids; by default, the line's position"
    )
    experiment.add_argument("--model", default="boosted", choices=_PARAM_GRIDS)
    experiment.add_argument(
        "--grid", type=json.loads, default={}, help="JSON of values to try"
    )
    experiment.add_argument("--folds", type=int, default=5)

    train = add_command("train", _train, "feed", "output_dir")
    train_prepared = add_command(
        "train-prepared", _run_train_prepared, "dataset_dir", "output_dir"
    )
    ensemble = add_command("ensemble", _run_ensemble, "panel", "output_dir")
    research = add_command("research", _run_research, "panel", "output_dir")
    for command in (train, train_prepared, ensemble, research):
        command.add_argument("--trees", type=int, default=BoostingSettings.n_rounds)
    for command in (ensemble, research):
        command.add_argument("--epochs", type=int, default=NeuralSettings.n_epochs)
    for command in (prepare, train, ensemble, research):
        _add_split_options(command)

    add_command("score", _run_score, "model_dir", "requests", "output_dir")
    feed_scoring = add_command(
        "score-feed", _run_score_feed, "model_dir", "feed", "output"
    )
    picks = add_command("picks", _run_picks, "model_dir", "panel", "output_dir")
    picks.add_argument("--quantile", type=float, default=TOP_QUANTILE)
    for command in (prepare, train, ensemble, research, feed_scoring, picks):
        _add_feed_options(command)

    deliver = add_command("deliver", _deliver, "store", "rows")
    deliver.add_argument(
        "--id", required=True, help="integer column; the highest id wins"
    )
    deliver.add_argument(
        "--initial", action="store_true", help="the rows are the initial panel"
    )
    deliver.add_argument(
        "--features", action="store_true", help="the store also keeps features"
    )

    requests = add_command(
        "stream-requests", _run_stream_requests, "model_dir", "arrivals", "output_dir"
    )

    panel = add_command("stream-panel", _run_stream_panel, "arrivals", "output_dir")
    panel.add_argument("--keep", required=True, choices=_PANEL_STREAMS)
    panel.add_argument(
        "--schema", required=True, help="the arriving files' columns, as DDL"
    )

    blend = add_command(
        "stream-blend", _run_stream_blend, "scores", "logits", "output_dir"
    )
    blend.add_argument(
        "--weight", type=float, default=TREE_WEIGHT, help="the trees' share"
    )

    metrics = add_command(
        "stream-metrics", _run_stream_metrics, "panel", "arrivals", "output_dir"
    )
    metrics.add_argument("--score", default=SCORE, help="column of probabilities")

    for command in (panel, blend, metrics):
        _add_row_id_option(command)
    for command in (requests, panel, blend, metrics):
        _add_interval_option(command)
    for command in (deliver, requests, panel, blend, metrics):
        _add_layout_options(command)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("panelcast").setLevel(logging.INFO)
    args.job(start_session(), args)
