"""Walk-forward scoring: each period is scored by a model trained only on earlier data."""

from __future__ import annotations

import datetime as dt
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.columns import DATE, LABEL, SCORE
from panelcast.concurrency import run_concurrently
from panelcast.functions.dates import period_start, timestamp_literal
from panelcast.models.inputs import fit_inputs
from panelcast.models.trees import BoostingSettings
from panelcast.operators.labels import NEXT_DATE
from panelcast.operators.splits import SPLIT_NAMES
from panelcast.plans.study import LATER_SPLITS, Study


def walk_forward_scores(
    study: Study, settings: BoostingSettings, *, months: int = 6
) -> DataFrame:
    """Score the rows after the training period, refitting every ``months`` calendar months.

    Each period's model is trained on the ``n_train`` rows whose next close precedes the period
    start. Filtering on the row's own date could leak labels that were not yet known.
    ``pred_prob`` is null unless the training rows contain both classes.
    """
    holdout = study.rows(*LATER_SPLITS).withColumn(
        "period_start", period_start(DATE, months)
    )
    unscored = holdout.withColumn(SCORE, F.lit(None).cast("double"))

    def select_output(scored: DataFrame, n_train: int) -> DataFrame:
        n_train_col = F.lit(n_train).cast("bigint").alias("n_train")
        return scored.select(
            study.row_id, DATE, "period_start", n_train_col, LABEL, SCORE
        )

    def score_period(start: dt.datetime) -> DataFrame:
        start_ts = timestamp_literal(start)
        period_df = unscored.filter(
            (F.col(DATE) >= start_ts) & (F.col("period_start") == start_ts)
        )
        train_df = study.rows(*SPLIT_NAMES).filter(F.col(NEXT_DATE) < start_ts)
        class_counts = dict(train_df.groupBy(LABEL).count().collect())
        if len(class_counts) == 2:
            preprocessor, training_set = fit_inputs(
                train_df, study.row_id, study.numeric, scaled=False
            )
            period_df = settings.fit(training_set).predict(
                preprocessor.transform(period_df)
            )
        return select_output(period_df, sum(class_counts.values()))

    starts = sorted(
        row[0] for row in holdout.select("period_start").distinct().collect()
    )
    results = run_concurrently(
        holdout.sparkSession, [partial(score_period, start) for start in starts]
    )
    return (
        reduce(DataFrame.unionByName, results)
        if results
        else select_output(unscored, 0)
    )
