"""Batch scoring of request tables, feeds and the latest trading day with a saved ensemble."""

from __future__ import annotations

from typing import Unpack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.columns import DATE, FUTURE_RET, LABEL, NUMERIC_FEATURES, STOCK
from panelcast.functions.dates import timestamp_literal
from panelcast.models.ensemble import BOOSTED_PROB, NEURAL_PROB, Ensemble
from panelcast.operators.features import (
    LOOKBACK,
    build_features,
    with_trailing_features,
)
from panelcast.operators.ranking import top_n_per_group
from panelcast.operators.requests import REQUEST_ID, parse_requests
from panelcast.operators.row_keys import ensure_row_key
from panelcast.operators.selection import TOP_QUANTILE, top_quantile_select
from panelcast.operators.skew import GroupSizes
from panelcast.plans.prepare import FeedOptions, load_panel
from panelcast.sources.files import (
    read_table,
    report_row_counts,
    write_parquet,
    write_tables,
)
from panelcast.sources.scratch import materialize


def score_parsed_requests(
    ensemble: Ensemble, parsed: DataFrame
) -> dict[str, DataFrame]:
    """Return ``replies`` for valid requests and a ``quarantine`` of invalid ones with their errors."""
    scored = ensemble.score(parsed.filter("is_valid"))
    replies = scored.select(REQUEST_ID, BOOSTED_PROB, NEURAL_PROB, "prob_up", "label")
    return {
        "replies": replies.withColumn("model", F.lit(ensemble.version)),
        "quarantine": parsed.filter(~F.col("is_valid")).select(
            REQUEST_ID, "body", "bad_fields"
        ),
    }


def score_requests(
    spark: SparkSession, model_dir: str, requests_path: str, output_dir: str
) -> DataFrame:
    """Score each valid request once and overwrite the ``replies`` and ``quarantine`` tables."""
    ensemble = Ensemble.load(spark, model_dir)
    parsed = materialize(parse_requests(read_table(spark, requests_path)))
    outputs = write_tables(score_parsed_requests(ensemble, parsed), output_dir)
    report_row_counts(outputs)
    return outputs["replies"].rows


def score_feed(
    spark: SparkSession,
    model_dir: str,
    feed_path: str,
    output_path: str,
    *,
    row_id: str | None = None,
    **feed_options: Unpack[FeedOptions],
) -> DataFrame:
    """Score feed rows with a non-null date using a saved ensemble and overwrite ``output_path``.

    Nothing is refitted and incomplete rows are retained: missing features are imputed with their
    training medians and counted in ``n_filled``. The output includes forward returns and labels
    for evaluation and backtesting.
    """
    ensemble = Ensemble.load(spark, model_dir)
    panel, row_key = ensure_row_key(
        load_panel(spark, feed_path, row_id=row_id, **feed_options), row_id
    )
    features = build_features(panel, row_key).dropna(subset=DATE)
    scored = ensemble.score(ensemble.preprocessor.scaler.impute(features))
    passthrough_cols = [
        *([row_id] if row_id else []),
        DATE,
        STOCK,
        FUTURE_RET,
        LABEL,
        *NUMERIC_FEATURES,
    ]
    scored = scored.select(
        *passthrough_cols, "n_filled", BOOSTED_PROB, NEURAL_PROB, "prob_up", "label"
    )
    return write_parquet(scored, output_path).rows


def pick_stocks(
    spark: SparkSession,
    model_dir: str,
    panel_path: str,
    output_dir: str,
    *,
    row_id: str | None = None,
    q: float = TOP_QUANTILE,
    **feed_options: Unpack[FeedOptions],
) -> DataFrame:
    """Score the panel's latest date and flag stocks at or above the ``q`` quantile as selected.

    Each date is written to its own partition directory under ``output_dir``, so a rerun overwrites
    only that date.
    """
    ensemble = Ensemble.load(spark, model_dir)
    panel, row_id = ensure_row_key(
        load_panel(spark, panel_path, row_id=row_id, **feed_options), row_id
    )
    latest_date = panel.agg(F.max(DATE)).first()[0]
    if latest_date is None:
        raise ValueError(f"The panel at {panel_path} has no dated rows")

    is_latest = F.col(DATE) == timestamp_literal(latest_date)
    latest_first = [F.desc(DATE), F.desc(row_id)]
    history = top_n_per_group(
        panel.filter(~is_latest), [STOCK], latest_first, LOOKBACK, "_age"
    )
    recent = materialize(history.drop("_age").unionByName(panel.filter(is_latest)))
    sizes = GroupSizes(recent)
    features = with_trailing_features(recent, row_id, sizes=sizes).filter(is_latest)
    scored = ensemble.score(features.dropna(subset=list(NUMERIC_FEATURES)))
    scored = materialize(
        scored.select(row_id, DATE, STOCK, BOOSTED_PROB, NEURAL_PROB, "prob_up")
    )
    picks = top_quantile_select(scored, "prob_up", q=q).drop("threshold")
    return write_parquet(picks, f"{output_dir}/day={latest_date.date()}").rows
