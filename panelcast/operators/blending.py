"""Blend tree model and neural ensemble scores, and tune the blend weight."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.columns import LABEL, SCORE
from panelcast.functions.numbers import finite_or_null
from panelcast.functions.scores import (
    TREE_WEIGHT,
    blend,
    mean_logit,
    sigmoid,
    threshold_label,
)
from panelcast.operators.classification import classification_metrics
from panelcast.operators.reshape import explode_entries, fill_missing_keys

TREE_PROB = "tree_prob"
NET_PROB = "net_prob"


def with_ensemble_probability(df: DataFrame, logits_col: str = "logits") -> DataFrame:
    """Add ``n_members``, the mean member ``logit`` and its probability ``net_prob``.

    Logits are averaged, not probabilities. The result is null if any member's logit is invalid.
    """
    n_members = F.coalesce(F.array_size(logits_col), F.lit(0))
    averaged_df = df.withColumns(
        {"n_members": n_members, "logit": mean_logit(logits_col)}
    )
    return averaged_df.withColumn(NET_PROB, sigmoid("logit"))


def align_scores(tree_df: DataFrame, logits_df: DataFrame, id_col: str) -> DataFrame:
    """Inner-join ``tree_prob`` and ``net_prob``, keeping only the rows scored by both models."""
    net_df = with_ensemble_probability(logits_df).select(id_col, NET_PROB)
    return tree_df.select(id_col, finite_or_null(TREE_PROB).alias(TREE_PROB)).join(
        net_df, id_col
    )


def with_blend(
    df: DataFrame,
    tree_col: str = TREE_PROB,
    net_col: str = NET_PROB,
    weight: float = TREE_WEIGHT,
) -> DataFrame:
    """Add the blended probability ``prob_up`` and its predicted class ``label``."""
    blended_df = df.withColumn("prob_up", blend(tree_col, net_col, weight))
    return blended_df.withColumn("label", threshold_label("prob_up"))


def evaluate_blends(
    df: DataFrame,
    key_col: str,
    weights: Mapping[object, float],
    tree_col: str = TREE_PROB,
    net_col: str = NET_PROB,
) -> DataFrame:
    """Compute classification metrics for each named weight on the rows that have both scores."""
    candidates = [
        {key_col: name, "weight": float(weight)} for name, weight in weights.items()
    ]
    scored_df = df.select(LABEL, tree_col, net_col, explode_entries(candidates))
    scored_df = scored_df.withColumn(SCORE, blend(tree_col, net_col, F.col("weight")))
    metrics_df = classification_metrics(scored_df, by=[key_col])
    weight_map = F.create_map(
        *[F.lit(value) for entry in candidates for value in entry.values()]
    )
    return fill_missing_keys(
        metrics_df, key_col, weights, {"n_rows": 0, "f1": 0.0}
    ).select(
        key_col,
        weight_map[F.col(key_col)].alias("weight"),
        "n_rows",
        "auc",
        "accuracy",
        "f1",
    )


def blend_weight_search(
    df: DataFrame,
    tree_col: str = TREE_PROB,
    net_col: str = NET_PROB,
    *,
    n_steps: int = 10,
) -> DataFrame:
    """Grid-search the blend weights 0, 1/n, ..., 1 by AUC.

    ``is_best`` marks the highest AUC, with ties broken by the smallest weight.
    """
    weights = {step: step / n_steps for step in range(n_steps + 1)}
    rank = F.row_number().over(Window.partitionBy().orderBy(F.desc("auc"), "step"))
    is_best = (rank == 1) & F.col("auc").isNotNull()
    return evaluate_blends(df, "step", weights, tree_col, net_col).select(
        "step", "weight", "n_rows", "auc", is_best.alias("is_best")
    )


def best_blend_weight(
    df: DataFrame, tree_col: str = TREE_PROB, net_col: str = NET_PROB
) -> float:
    """Return the best weight from the grid search, or the default if the AUC is undefined."""
    best_row = blend_weight_search(df, tree_col, net_col).filter("is_best").first()
    return TREE_WEIGHT if best_row is None else best_row["weight"]
