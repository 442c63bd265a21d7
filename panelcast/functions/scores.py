"""Column expressions for converting between logits, probabilities, blended scores and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelcast.functions.expressions import as_column, quoted
from panelcast.functions.numbers import finite_or_null

# The tree model's weight in a blended score, and the minimum probability for predicting class 1.
TREE_WEIGHT = 0.6
CLASS_THRESHOLD = 0.5


def sigmoid(logit_col: str) -> Column:
    """Convert a logit to a probability. Extreme logits saturate to 0 or 1."""
    return F.expr(f"1 / (1 + exp(-{quoted(logit_col)}))")


def mean_logit(logits_col: str) -> Column:
    """Average an array of ensemble member logits.

    Returns null if the array is null or empty, or contains a null or non-finite value. Values are
    summed in sorted order so that floating-point rounding does not depend on the array order.
    """
    logits = quoted(logits_col)
    return F.expr(f"""aggregate(
            sort_array({logits}), 0D, (total, member) -> total + member,
            total -> if(abs(total) < double('Infinity'), try_divide(total, size({logits})), NULL)
        )""")


def blend(
    tree_col: str, neural_col: str, weight: Column | float = TREE_WEIGHT
) -> Column:
    """Return the weighted mean of two probabilities, with ``weight`` applied to ``tree_col``."""
    return weight * as_column(tree_col) + (1 - weight) * as_column(neural_col)


def threshold_label(probability_col: str, threshold: float = CLASS_THRESHOLD) -> Column:
    """Return 1 if the probability is at least the threshold, else 0; null if it is not finite."""
    return (finite_or_null(probability_col) >= threshold).cast("int")


def argmax_label(probability_col: str) -> Column:
    """Return the more probable class. Unlike ``threshold_label``, a tie at 0.5 gives class 0."""
    return F.expr(f"bigint({quoted(probability_col)} > 0.5)")


def cross_entropy(logit_col: str, label_col: str) -> Column:
    """Compute binary cross-entropy, ``ln(1 + exp(z)) - y * z``, in a numerically stable form."""
    z, y = quoted(logit_col), quoted(label_col)
    return F.expr(f"greatest({z}, 0) - {z} * {y} + log1p(exp(-abs({z})))")
