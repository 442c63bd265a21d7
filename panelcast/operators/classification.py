"""Binary classification metrics for scores against 0/1 labels.

Every metric takes ``by``, so many models, weights or segments are evaluated in one job. Rows
without a finite score or a 0/1 label are excluded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.columns import LABEL, SCORE
from panelcast.functions.expressions import (
    to_agg_columns,
    double_sql,
    to_column_map,
    over,
    quoted,
)
from panelcast.functions.numbers import finite_or_null, round_to_bits
from panelcast.functions.scores import CLASS_THRESHOLD, cross_entropy
from panelcast.sources.scratch import materialize

CONFUSION_CELLS = ("tp", "fp", "fn", "tn")

# Precisions, in significant bits, of the nested score ranges used to aggregate the AUC.
_RANGE_BITS = (31, 10)
_HISTOGRAM_BITS = 13

_CLASS_COUNTS = {
    "n_positive": "count_if(_label = 1)",
    "n_negative": "count_if(_label = 0)",
}
_N_PAIRS_SQL = "(double(n_positive) * n_negative)"
_AUC_SQL = f"try_divide(wins, {_N_PAIRS_SQL}) AS auc"
_ACCURACY_SQL = "try_divide(tp + tn, tp + fp + fn + tn) AS accuracy"
_F1_SQL = "coalesce(try_divide(2 * tp, 2 * tp + fp + fn), 0) AS f1"


def classification_metrics(
    df: DataFrame,
    score: str = SCORE,
    label: str = LABEL,
    *,
    by: Sequence[str] = (),
    threshold: float = CLASS_THRESHOLD,
    copies: str | None = None,
) -> DataFrame:
    """Compute ``n_rows``, exact ``auc``, ``accuracy`` and positive-class ``f1`` per group.

    Tied scores count half in the AUC, which is null if a class is absent. ``copies`` optionally
    names a column of frequency weights: the number of identical rows each row represents.
    """
    totals = _count_concordant_pairs(
        _class_counts_by_score(df, score, label, by, copies), by, threshold
    )
    confusion = totals.withColumns(
        to_column_map(fn="n_positive - tp", tn="n_negative - fp")
    )
    n_rows = "coalesce(n_positive + n_negative, 0) AS n_rows"
    return confusion.selectExpr(
        *map(quoted, by), n_rows, _AUC_SQL, _ACCURACY_SQL, _F1_SQL
    )


def roc_auc(
    df: DataFrame,
    score: str = SCORE,
    label: str = LABEL,
    *,
    by: Sequence[str] = (),
    copies: str | None = None,
) -> DataFrame:
    """Compute ``n_rows`` and the exact ``auc`` per group."""
    metrics = classification_metrics(df, score, label, by=by, copies=copies)
    return metrics.select(*by, "n_rows", "auc")


def approx_roc_auc(
    df: DataFrame,
    score: str = SCORE,
    label: str = LABEL,
    *,
    by: Sequence[str] = (),
    tolerance: float = 0.002,
) -> DataFrame:
    """Compute exact class counts and an ``auc`` accurate to within ``tolerance`` per group.

    Only a histogram of the scores is shuffled. Pairs in the same bin count as ties, which bounds
    the error. Falls back to the exact AUC if scores are so clustered that the error bound exceeds
    the tolerance.
    """
    bins = (
        _labeled_scores(df, score, label, by)
        .groupBy(*by, round_to_bits("_score", _HISTOGRAM_BITS).alias("_range"))
        .agg(*to_agg_columns(**_CLASS_COUNTS, all_tied="min(_score) = max(_score)"))
        .withColumns(
            to_column_map(
                wins=f"{_N_PAIRS_SQL} / 2", doubt=f"if(all_tied, 0, {_N_PAIRS_SQL} / 2)"
            )
        )
    )
    totals = materialize(_merge_ranges(bins, by, None, ["doubt"]))
    if not totals.filter(f"doubt > {tolerance} * {_N_PAIRS_SQL}").isEmpty():
        totals = _count_concordant_pairs(
            _class_counts_by_score(df, score, label, by), by, CLASS_THRESHOLD
        )
    return totals.selectExpr(*map(quoted, by), *_CLASS_COUNTS, _AUC_SQL)


def _labeled_scores(
    df: DataFrame, score: str, label: str, by: Sequence[str]
) -> DataFrame:
    scores = df.select(*by, finite_or_null(score), label).toDF(*by, "_score", "_label")
    return scores.filter("_score IS NOT NULL AND _label IN (0, 1)")


def _class_counts_by_score(
    df: DataFrame, score: str, label: str, by: Sequence[str], copies: str | None = None
) -> DataFrame:
    """Count the rows of each class per distinct score.

    Invalid rows contribute zero instead of being filtered out first. Predicate pushdown would
    copy the score expression into that filter, evaluating the model twice on every row.
    """
    scores = df.select(*by, finite_or_null(score), label, copies or F.lit(1))
    counts = {
        name: f"sum(if(_range IS NOT NULL AND _label = {value}, _copies, 0))"
        for name, value in (("n_positive", 1), ("n_negative", 0))
    }
    by_score = scores.toDF(*by, "_range", "_label", "_copies").groupBy(*by, "_range")
    return by_score.agg(*to_agg_columns(**counts)).filter("n_positive + n_negative > 0")


def _count_concordant_pairs(
    score_counts: DataFrame, by: Sequence[str], threshold: float
) -> DataFrame:
    """Count positive-negative pairs in which the positive scores higher, without a global sort.

    Distinct scores are aggregated hierarchically: into fine ranges, then coarse ranges, then the
    total. A range contains at most 2^22 subranges regardless of the score distribution, so window
    partitions stay bounded as the data grows.
    """
    prediction_sql = f"int(_range >= {double_sql(threshold)})"
    ranges = score_counts.withColumns(
        to_column_map(
            wins=f"{_N_PAIRS_SQL} / 2",
            tp=f"{prediction_sql} * n_positive",
            fp=f"{prediction_sql} * n_negative",
        )
    )
    for bits in (*_RANGE_BITS, None):
        ranges = _merge_ranges(ranges, by, bits, ["tp", "fp"])
    return ranges


def _merge_ranges(
    ranges: DataFrame,
    by: Sequence[str],
    bits: int | None,
    extra_sum_columns: Sequence[str],
) -> DataFrame:
    """Roll up score ranges to ``bits`` precision, or to one row per group if ``bits`` is None."""
    keys = list(by)
    if bits is not None:
        ranges = ranges.withColumn("_wider", round_to_bits("_range", bits))
        keys.append("_wider")
    negatives_below = f"sum(n_negative) {over(keys, '_range', 'ROWS UNBOUNDED PRECEDING')} - n_negative"
    sums = {
        name: f"sum({name})" for name in (*_CLASS_COUNTS, "wins", *extra_sum_columns)
    }
    return (
        ranges.withColumn(
            "wins", F.expr(f"wins + double(n_positive) * ({negatives_below})")
        )
        .groupBy(*keys)
        .agg(*to_agg_columns(**sums))
        .withColumnRenamed("_wider", "_range")
    )


def confusion_counts(
    df: DataFrame,
    prediction: Column | str,
    label: str = LABEL,
    *,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute ``tp``, ``fp``, ``fn``, ``tn``, ``accuracy`` and ``f1`` of predictions per group."""
    predictions = df.select(*by, prediction, label).toDF(*by, "_predicted", "_label")
    confusion_aggs = to_agg_columns(
        tp="count_if(_predicted = 1 AND _label = 1)",
        fp="count_if(_predicted = 1 AND _label = 0)",
        fn="count_if(_predicted = 0 AND _label = 1)",
        tn="count_if(_predicted = 0 AND _label = 0)",
    )
    return with_accuracy_and_f1(predictions.groupBy(*by).agg(*confusion_aggs))


def with_accuracy_and_f1(counts: DataFrame) -> DataFrame:
    """Add ``accuracy`` and positive-class ``f1`` from ``tp``, ``fp``, ``fn`` and ``tn``."""
    return counts.selectExpr("*", _ACCURACY_SQL, _F1_SQL)


def classification_report(
    df: DataFrame, prediction: Column | str, label: str = LABEL
) -> DataFrame:
    """Report precision, recall, F1 and support per class, plus their averages and the accuracy.

    A class is included if it appears in the labels or predictions. Undefined metrics are 0. The
    'accuracy' entry stores its value in ``f1``.
    """
    class_metrics = (
        confusion_counts(df, prediction, label)
        .selectExpr("stack(2, '0', tn, fn, fp, '1', tp, fp, fn) AS (class, tp, fp, fn)")
        .filter("tp + fp + fn > 0")
        .selectExpr(
            "class",
            "coalesce(try_divide(tp, tp + fp), 0) AS precision",
            "coalesce(try_divide(tp, tp + fn), 0) AS recall",
            _F1_SQL,
            "tp + fn AS support",
        )
    )
    # Every entry is a weighted mean over classes. Accuracy is recall weighted by support.
    weighted_metrics = class_metrics.selectExpr(
        """stack(4,
            class,          1L,      precision, recall, f1,
            'accuracy',     support, NULL,      NULL,   recall,
            'macro avg',    1L,      precision, recall, f1,
            'weighted avg', support, precision, recall, f1
        ) AS (entry, weight, precision, recall, f1)""",
        "support",
    )
    means = {
        name: f"sum(weight * {name}) / sum(weight)"
        for name in ("precision", "recall", "f1")
    }
    return weighted_metrics.groupBy("entry").agg(
        *to_agg_columns(**means, support="sum(support)")
    )


def log_loss(
    df: DataFrame, logit: str = "logit", label: str = LABEL, *, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n_rows`` and the mean cross-entropy from logits per group, without clipping."""
    scores = _labeled_scores(df, logit, label, by)
    return scores.groupBy(*by).agg(
        F.count("*").alias("n_rows"),
        F.avg(cross_entropy("_score", "_label")).alias("log_loss"),
    )
