"""Shapley feature contributions, estimated by permutation sampling.

Following Štrumbelj and Kononenko (2014), each permutation starts from a background row and
replaces its features with those of the explained row, one at a time. Each change in the prediction
is the marginal contribution of the feature just replaced. These sum to the difference between the
two rows' predictions, so contributions are additive regardless of the number of permutations.
"""

from __future__ import annotations

import random
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.columns import MODEL_INPUTS, SCORE
from panelcast.functions.expressions import json_literal
from panelcast.models.inputs import X_CAT, X_NUM, X_RAW, TrainingSet
from panelcast.models.linear import LogisticModel
from panelcast.models.network import as_matrix
from panelcast.models.neural import NeuralEnsemble
from panelcast.models.trees import BoostedTrees, Node, TreeModel
from panelcast.operators.reshape import fill_missing_keys
from panelcast.operators.splits import SEED
from panelcast.shipping import ship_package
from panelcast.sources.scratch import materialize

# Maximum number of scores (rows x coalitions) that a task holds in memory at once.
_MAX_COALITIONS_PER_BATCH = 1_000_000


def shapley_contributions(
    model: TreeModel | LogisticModel | NeuralEnsemble,
    training: TrainingSet,
    inputs: DataFrame,
    key: str,
    features: Sequence[str] = MODEL_INPUTS,
    *,
    n_background: int = 16,
    seed: int = SEED,
) -> DataFrame:
    """Return ``contribution``, ``base_value`` and ``pred_prob``, one row per ``key`` and feature.

    ``features`` lists the feature names, numeric first. The background is a seeded sample of
    training rows, and ``base_value`` is its mean prediction. A row's coalitions are generated,
    scored and aggregated within one task, so only one row per key is shuffled.
    """
    numeric_col = X_RAW if isinstance(model, TreeModel) else X_NUM
    sample_df = training.rows.orderBy(F.xxhash64(F.lit(seed), key)).limit(n_background)
    # Materialize first: under a Python UDF, the limit could be planned as a full sort.
    background = model.predict(materialize(sample_df)).collect()
    base_value = sum(row[SCORE] for row in background) / len(background)
    coalitions = _sample_coalitions(
        [row[numeric_col] + row[X_CAT] for row in background], random.Random(seed)
    )

    n_partitions = int(inputs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    features_df = inputs.select(key, numeric_col, X_CAT).repartition(n_partitions, key)
    if isinstance(model, BoostedTrees):
        scored_df, prediction, marginals = _score_coalitions_inline(
            model, features_df, coalitions
        )
    else:
        scored_df, prediction, marginals = _score_coalitions_exploded(
            model, features_df, coalitions, numeric_col, training
        )
    contribution_columns = [
        (F.sum(marginal) / len(background)).alias(name)
        for name, marginal in zip(features, marginals, strict=True)
    ]
    return (
        scored_df.groupBy(key)
        .agg(F.max(prediction).alias(SCORE), *contribution_columns)
        .unpivot([key, SCORE], list(features), "feature", "contribution")
        .select(
            key, "feature", "contribution", F.lit(base_value).alias("base_value"), SCORE
        )
    )


def _score_coalitions_exploded(
    model: TreeModel | LogisticModel | NeuralEnsemble,
    df: DataFrame,
    coalitions: Sequence[dict],
    numeric_col: str,
    training: TrainingSet,
) -> tuple[DataFrame, Column, list[Column]]:
    """Explode each row into one row per coalition and score the result.

    Returns the scored DataFrame, an expression for the original row's prediction, and one
    expression per feature whose sum over coalitions is its total marginal contribution.
    """

    def get_coalition_columns(field: str) -> list[Column]:
        columns = zip(*[coalition[field] for coalition in coalitions])
        return [
            json_literal(list(values), "array<double>")[F.col("_stop")]
            for values in columns
        ]

    n_numeric = training.n_numeric
    background_values = get_coalition_columns("stand_ins")
    numeric = [
        F.coalesce(value, F.col(numeric_col)[i])
        for i, value in enumerate(background_values[:n_numeric])
    ]
    categorical = [
        F.coalesce(value, F.col(X_CAT)[i])
        for i, value in enumerate(background_values[n_numeric:])
    ]
    masked_features = {
        numeric_col: F.array(*numeric),
        X_CAT: F.array(*categorical).cast("array<bigint>"),
    }
    df = df.withColumn(
        "_stop", F.explode(F.sequence(F.lit(0), F.lit(len(coalitions) - 1)))
    )
    prediction = F.when(F.col("_stop") == len(background_values), F.col(SCORE))
    marginals = [sign * F.col(SCORE) for sign in get_coalition_columns("signs")]
    return model.predict(df.withColumns(masked_features)), prediction, marginals


def _score_coalitions_inline(
    model: BoostedTrees, df: DataFrame, coalitions: Sequence[dict]
) -> tuple[DataFrame, Column, list[Column]]:
    """Like ``_score_coalitions_exploded``, but score boosted trees without exploding rows."""
    trees = model.trees(df.sparkSession)
    background_values = np.array(
        [coalition["stand_ins"] for coalition in coalitions], float
    )
    coalition_mask = np.array(
        [
            [value is None for value in coalition["stand_ins"]]
            for coalition in coalitions
        ]
    )
    signs = np.array([coalition["signs"] for coalition in coalitions])
    n_features = signs.shape[1]
    inclusion_steps = np.nonzero(signs.T == 1)[1].reshape(n_features, -1).T
    batch_size = max(1, _MAX_COALITIONS_PER_BATCH // len(coalitions))

    def explain_batch(inputs: np.ndarray) -> np.ndarray:
        logits = np.zeros((len(inputs), len(background_values)))
        for tree in trees:
            logits += _coalition_logits(tree, inputs, background_values, coalition_mask)
        scores = 1 / (1 + np.exp(-logits))
        marginals = np.zeros(inputs.shape)
        for steps in inclusion_steps:
            marginals = marginals - scores[:, steps - 1] + scores[:, steps]
        return np.column_stack([marginals, scores[:, n_features]])

    @F.arrow_udf("array<double>")
    def explain_rows(input_lists: pa.Array) -> pa.Array:
        inputs = as_matrix(input_lists, n_features)
        results = np.concatenate(
            [
                *map(
                    explain_batch,
                    np.split(inputs, range(batch_size, len(inputs), batch_size)),
                )
            ]
        )
        offsets = np.arange(0, results.size + 1, n_features + 1, dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, results.ravel())

    ship_package(df.sparkSession)
    scored_df = df.withColumn(
        "_walks", explain_rows(F.concat(X_RAW, F.col(X_CAT).cast("array<double>")))
    )
    *marginals, prediction = (F.col("_walks")[index] for index in range(n_features + 1))
    return scored_df, prediction, marginals


def _coalition_logits(
    tree: Sequence[Node],
    inputs: np.ndarray,
    background_values: np.ndarray,
    coalition_mask: np.ndarray,
) -> np.ndarray:
    """Compute one tree's contribution to the logit for each row and coalition.

    Rows with identical decisions at every split reach the same leaves, so they are evaluated once.
    """
    decisions = np.column_stack([node.sends_left(inputs) for node in tree])
    packed = np.packbits(decisions, axis=1)
    patterns = packed.view(f"V{packed.shape[1]}").ravel()
    _, unique_indices, inverse = np.unique(
        patterns, return_index=True, return_inverse=True
    )

    def evaluate_subtree(index: int) -> np.ndarray | float:
        node = tree[index]
        if node.is_leaf:
            return node.logit
        in_coalition = coalition_mask[:, node.feature]
        goes_left = decisions[unique_indices, index, np.newaxis] & in_coalition
        goes_left |= node.sends_left(background_values) & ~in_coalition
        return np.where(
            goes_left, evaluate_subtree(node.left), evaluate_subtree(node.right)
        )

    return np.broadcast_to(
        evaluate_subtree(0), (len(unique_indices), len(background_values))
    ).take(inverse, axis=0)


def _sample_coalitions(
    background: Sequence[list[float]], rng: random.Random
) -> list[dict]:
    """Sample one feature permutation per background row and return the coalition at each step.

    ``stand_ins`` holds the background values still in use, or None where the explained row's
    value applies. ``signs`` is +1 for the feature just added and -1 for the one added next.
    Every second permutation reverses the previous one (antithetic sampling) to reduce variance.
    """
    permutation = list(range(len(background[0])))
    coalitions = []
    for row_index, values in enumerate(background):
        permutation = (
            permutation[::-1]
            if row_index % 2
            else rng.sample(permutation, len(permutation))
        )
        ranks = [permutation.index(index) for index in range(len(permutation))]
        for n_replaced in range(len(permutation) + 1):
            background_values = [
                None if rank < n_replaced else value
                for rank, value in zip(ranks, values)
            ]
            signs = [(rank == n_replaced - 1) - (rank == n_replaced) for rank in ranks]
            coalitions.append({"stand_ins": background_values, "signs": signs})
    return coalitions


def feature_importance(
    contributions: DataFrame, features: Sequence[str] = MODEL_INPUTS
) -> DataFrame:
    """Rank features by mean absolute contribution."""
    means_df = contributions.groupBy("feature").agg(
        F.count("*").alias("n_rows"),
        F.avg(F.abs("contribution")).alias("mean_abs"),
        F.avg("contribution").alias("mean_signed"),
    )
    rank = F.row_number().over(Window.orderBy(F.desc("mean_abs"), "feature"))
    return fill_missing_keys(means_df, "feature", features, {"n_rows": 0}).withColumn(
        "importance_rank", rank
    )
