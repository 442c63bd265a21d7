"""Queries that blend stored scores and evaluate them against realized labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from panelcast.columns import CATEGORY_FEATURES, DATE, FUTURE_RET, LABEL, SCORE, STOCK
from panelcast.functions.scores import TREE_WEIGHT, blend, threshold_label
from panelcast.operators import blending, classification
from panelcast.operators.blending import NET_PROB, TREE_PROB
from panelcast.operators.categories import LEVEL_KEYS, explode_categories
from panelcast.operators.comparison import compare_models
from panelcast.operators.reshape import fill_missing_keys
from panelcast.operators.splits import DEFAULT_SPLIT, SPLIT
from panelcast.queries.tables import ROW_ID, labeled_panel, table
from panelcast.sources.files import write_predictions
from panelcast.sources.scratch import materialize, new_scratch_path

# Maps each external model to its score column in model_scores.
STORED_MODELS = {"tree": TREE_PROB, "forest": "forest_prob", "linear": "linear_prob"}


def _load_outcomes(
    spark: SparkSession, data_dir: str, *splits: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Load panel rows with a non-null date and forward return, including label and split."""
    labeled = labeled_panel(spark, data_dir, *splits, keep=keep)
    return DEFAULT_SPLIT.assign(labeled).dropna(subset=FUTURE_RET)


def _load_scored_outcomes(
    spark: SparkSession, data_dir: str, *splits: str, keep: Sequence[str] = ()
) -> DataFrame:
    outcomes = _load_outcomes(spark, data_dir, *splits, keep=keep)
    return outcomes.join(table(spark, data_dir, "model_scores"), ROW_ID)


def _load_aligned_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    tree_scores = table(spark, data_dir, "model_scores")
    member_logits = table(spark, data_dir, "member_logits")
    return blending.align_scores(tree_scores, member_logits, ROW_ID)


def mean_member_logit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the network ensemble's mean logit and probability for each row."""
    scored = blending.with_ensemble_probability(table(spark, data_dir, "member_logits"))
    return scored.select(ROW_ID, "n_members", "logit", NET_PROB)


def align_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the tree and network probabilities to each row's realized return and label."""
    labeled = labeled_panel(spark, data_dir, keep=[STOCK])
    aligned = labeled.join(_load_aligned_scores(spark, data_dir), ROW_ID)
    return aligned.select(ROW_ID, DATE, STOCK, FUTURE_RET, LABEL, TREE_PROB, NET_PROB)


def blend_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the default blend and predicted class for rows that have both scores."""
    return blending.with_blend(_load_aligned_scores(spark, data_dir).dropna())


def blend_weight_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid-search eleven blend weights by validation AUC and flag the best one."""
    valid = _load_outcomes(spark, data_dir, "valid")
    return blending.blend_weight_search(
        valid.join(_load_aligned_scores(spark, data_dir), ROW_ID)
    )


def tuned_blend_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the validation-tuned blend with the default blend and each model on the test split."""
    holdout = _load_outcomes(spark, data_dir, "valid", "test")
    aligned = holdout.join(_load_aligned_scores(spark, data_dir), ROW_ID)
    splits = DEFAULT_SPLIT.cut(
        materialize(aligned.select(DATE, LABEL, TREE_PROB, NET_PROB))
    )
    tuned_weight = blending.best_blend_weight(splits["valid"])
    weights = {"tree": 1.0, "net": 0.0, "default": TREE_WEIGHT, "tuned": tuned_weight}
    return blending.evaluate_blends(splits["test"], "scorer", weights)


def prediction_csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stored tree model's predicted classes to an indexed CSV and return its rows."""
    predictions = table(spark, data_dir, "model_scores").withColumn(
        "class", threshold_label(TREE_PROB)
    )
    path = new_scratch_path(spark, "predictions")
    return write_predictions(predictions.dropna(subset="class"), ROW_ID, "class", path)


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stored tree model's exact AUC, accuracy and F1 per split."""
    scored = _load_scored_outcomes(spark, data_dir)
    return classification.classification_metrics(scored, TREE_PROB, by=[SPLIT])


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stored tree model's precision, recall and F1 per class on the test split."""
    test = _load_scored_outcomes(spark, data_dir, "test")
    return classification.classification_report(test, threshold_label(TREE_PROB))


def segment_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stored tree model's test metrics for each industry, market and size group."""
    test = _load_scored_outcomes(spark, data_dir, "test", keep=CATEGORY_FEATURES)
    segments = test.select(explode_categories(), TREE_PROB, LABEL)
    return classification.classification_metrics(segments, TREE_PROB, by=LEVEL_KEYS)


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each stored model's AUC over its full history, to within 0.002."""
    column_to_model = {column: model for model, column in STORED_MODELS.items()}
    scored = _load_scored_outcomes(spark, data_dir).withColumnsRenamed(column_to_model)
    by_model = scored.unpivot(LABEL, list(STORED_MODELS), "model", SCORE)
    estimates = classification.approx_roc_auc(by_model, by=["model"])
    return fill_missing_keys(
        estimates, "model", STORED_MODELS, {"n_positive": 0, "n_negative": 0}
    )


def log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cross-entropy of the network ensemble's mean logit per split."""
    scored = _load_outcomes(spark, data_dir).join(
        mean_member_logit(spark, data_dir), ROW_ID
    )
    return classification.log_loss(scored, by=[SPLIT])


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare all stored models and the default blend on classification and trading metrics."""
    scored = (
        labeled_panel(spark, data_dir, "test")
        .join(table(spark, data_dir, "model_scores"), ROW_ID, "left")
        .join(mean_member_logit(spark, data_dir), ROW_ID, "left")
    )
    return compare_models(
        scored, STORED_MODELS | {"net": NET_PROB, "blend": blend(TREE_PROB, NET_PROB)}
    )
