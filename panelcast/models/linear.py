"""Logistic regression, the baseline for the other model families."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.columns import LABEL, SCORE
from panelcast.functions.expressions import double_sql
from panelcast.functions.scores import sigmoid
from panelcast.models.inputs import X_CAT, X_NUM, TrainingSet
from panelcast.operators.lookup import LookupTable


@dataclass(frozen=True)
class LogisticModel:
    """A fitted intercept, one slope per numeric feature and one additive effect per category."""

    intercept: float
    slopes: Sequence[float]
    effects: Sequence[LookupTable]

    def predict(self, features_df: DataFrame, output_col: str = SCORE) -> DataFrame:
        """Add the probability of class 1 to a DataFrame with feature arrays."""
        return self.with_logit(features_df, output_col).withColumn(
            output_col, sigmoid(output_col)
        )

    def with_logit(
        self, features_df: DataFrame, output_col: str = "logit"
    ) -> DataFrame:
        """Add the logit of class 1 to a DataFrame with feature arrays."""
        terms = [double_sql(self.intercept)]
        terms += [
            f"{double_sql(slope)} * {X_NUM}[{i}]" for i, slope in enumerate(self.slopes)
        ]
        df = features_df
        effect_cols = [f"_effect{i}" for i in range(len(self.effects))]
        for i, table in enumerate(self.effects):
            df = table.attach(
                df,
                [F.col(X_CAT)[i]],
                {effect_cols[i]: "effect"},
                keys_as_in=features_df,
            )
        return df.withColumn(output_col, F.expr(" + ".join(terms + effect_cols))).drop(
            *effect_cols
        )


@dataclass(frozen=True)
class LogisticSettings:
    """Hyperparameters for L2-regularised logistic regression."""

    regularization: float = 0.001
    max_iterations: int = 100

    def fit(self, training: TrainingSet) -> LogisticModel:
        sizes = {
            f"code{index}": size for index, size in enumerate(training.cardinalities)
        }
        one_hot_cols = [f"{name}_indicators" for name in sizes]
        encoder = OneHotEncoder(
            inputCols=list(sizes), outputCols=one_hot_cols, dropLast=False
        )
        assembler = VectorAssembler(
            inputCols=["numbers", *one_hot_cols], outputCol="features"
        )
        regression = LogisticRegression(
            labelCol=LABEL,
            regParam=self.regularization,
            maxIter=self.max_iterations,
            family="binomial",
        )
        # Declare each column's size in its metadata to avoid running a Spark job to infer it.
        vector_metadata = {"ml_attr": {"num_attrs": training.n_numeric}}
        code_cols = [
            F.col(X_CAT)[i].alias(
                name, metadata={"ml_attr": {"type": "nominal", "num_vals": n}}
            )
            for i, (name, n) in enumerate(sizes.items())
        ]
        train_df = training.rows.select(
            array_to_vector(X_NUM).alias("numbers", metadata=vector_metadata),
            *code_cols,
            LABEL,
        )
        stages = [encoder, assembler, regression] if sizes else [assembler, regression]
        model = Pipeline(stages=stages).fit(train_df).stages[-1]

        end_offsets = np.cumsum([training.n_numeric, *training.cardinalities])
        slopes, *effects = np.split(model.coefficients.toArray(), end_offsets[:-1])
        tables = [_effect_table(train_df.sparkSession, values) for values in effects]
        return LogisticModel(model.intercept, slopes.tolist(), tables)


def _effect_table(spark: SparkSession, effects: np.ndarray) -> LookupTable:
    table = pa.table({"code": np.arange(len(effects)), "effect": effects})
    return LookupTable(spark.createDataFrame(table), ["code"], table.nbytes)
