"""Imputation and standardisation of numeric features using training set statistics."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.columns import NUMERIC_FEATURES
from panelcast.functions.expressions import to_agg_columns, double_sql, to_column_map
from panelcast.functions.numbers import finite_or_null, number_sql
from panelcast.operators.quantiles import group_quantiles
from panelcast.operators.reshape import explode_entries
from panelcast.operators.skew import GroupSizes


def scaler_statistics(
    train: DataFrame, features: Sequence[str] = NUMERIC_FEATURES
) -> DataFrame:
    """Compute each feature's exact median ``fill_value`` and post-imputation ``mean`` and ``scale``.

    ``scale`` is the population standard deviation, or 1 for a constant feature. Features with no
    values are omitted. ``train`` is scanned several times; materialize it first if it is expensive
    to compute.
    """
    cleaned = train.withColumns({name: finite_or_null(name) for name in features})
    unpivoted = cleaned.unpivot([], list(features), "feature", "value")
    # Unpivoting is cheap, so rescan a large table instead of materializing it a second time.
    sizes = GroupSizes(train)
    medians = group_quantiles(
        unpivoted,
        ["feature"],
        "value",
        {"fill_value": 0.5},
        sizes=sizes if sizes.is_small else None,
    )
    moments = to_agg_columns(
        n_present="count(value)",
        n_missing="count_if(value IS NULL)",
        present_mean="avg(value)",
        present_variance="var_pop(value)",
    )
    # Treat the imputed values as a second population with zero variance to avoid another pass.
    missing_rate = "(n_missing / (n_present + n_missing))"
    delta = "(fill_value - present_mean)"
    mean = f"present_mean + {missing_rate} * {delta}"
    variance = f"(1 - {missing_rate}) * (present_variance + {missing_rate} * {delta} * {delta})"
    return (
        unpivoted.groupBy("feature")
        .agg(*moments)
        .join(medians, "feature")
        .selectExpr(
            "feature",
            "n_present",
            "n_missing",
            "fill_value",
            f"if(present_variance > 0, {mean}, fill_value) AS mean",
            f"if(present_variance > 0, sqrt({variance}), 1) AS scale",
        )
    )


def approx_medians(
    train: DataFrame,
    features: Sequence[str] = NUMERIC_FEATURES,
    *,
    rank_error: float = 0.001,
) -> DataFrame:
    """Compute each feature's value count and median, within ``rank_error``, in a single pass."""
    accuracy = math.ceil(2 / rank_error)
    return train.select(
        explode_entries(
            {
                "feature": name,
                "n_present": F.count(finite_or_null(name)),
                "fill_value": F.percentile_approx(finite_or_null(name), 0.5, accuracy),
            }
            for name in features
        )
    )


class FeatureScale(NamedTuple):
    """Fitted imputation and scaling parameters for one numeric feature."""

    fill_value: float
    mean: float
    scale: float


@dataclass(frozen=True)
class NumericScaler:
    """Fitted medians, means and scales. Features with no training values are omitted."""

    scales: dict[str, FeatureScale]

    @classmethod
    def fit(
        cls, train: DataFrame, features: Sequence[str] = NUMERIC_FEATURES
    ) -> NumericScaler:
        fitted = {
            row.feature: FeatureScale(row.fill_value, row.mean, row.scale)
            for row in scaler_statistics(train, features).collect()
        }
        return cls({name: fitted[name] for name in features if name in fitted})

    def impute(self, df: DataFrame) -> DataFrame:
        """Impute missing values with the medians and count them per row as ``n_filled``."""
        n_filled = (
            " + ".join(f"int({number_sql(name)} IS NULL)" for name in self.scales)
            or "0"
        )
        imputed = {name: self._filled(name) for name in self.scales}
        return df.withColumns(to_column_map(**imputed, n_filled=n_filled))

    def filled(self) -> Column:
        """Return the imputed features as an array column."""
        return _double_array([self._filled(name) for name in self.scales])

    def standardized(self) -> Column:
        """Return the imputed, centred and scaled features as an array column."""
        expressions = [
            f"({self._filled(name)} - {double_sql(fitted.mean)}) / {double_sql(fitted.scale)}"
            for name, fitted in self.scales.items()
        ]
        return _double_array(expressions)

    def _filled(self, name: str) -> str:
        return (
            f"coalesce({number_sql(name)}, {double_sql(self.scales[name].fill_value)})"
        )


def _double_array(expressions: Sequence[str]) -> Column:
    return F.expr(f"CAST(array({', '.join(expressions)}) AS array<double>)")
