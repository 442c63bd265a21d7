"""Queries that fit preprocessing on the training split and apply it to all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.columns import (
    CATEGORY_FEATURES,
    DATE,
    LABEL,
    MODEL_INPUTS,
    NUMERIC_FEATURES,
)
from panelcast.models.inputs import X_CAT, X_NUM, Preprocessor
from panelcast.operators import categories, scaling
from panelcast.operators.features import build_features, with_trailing_features
from panelcast.operators.labels import NEXT_DATE
from panelcast.operators.requests import REQUEST_ID, parse_requests
from panelcast.operators.splits import DEFAULT_SPLIT, SPLIT
from panelcast.operators.target_encoding import with_ordered_target_statistics
from panelcast.queries.tables import ROW_ID, labeled_panel, panel, table
from panelcast.sources.scratch import materialize, new_scratch_path


def _train(df: DataFrame) -> DataFrame:
    return df.filter(DEFAULT_SPLIT.holds("train"))


def _train_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    # Trailing features never look ahead, so filter to the training split before the shuffle.
    return with_trailing_features(_train(panel(spark, data_dir)), ROW_ID).select(
        *MODEL_INPUTS
    )


def scaler_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median, mean and scale used to impute and standardise each numeric feature."""
    numeric_df = _train_inputs(spark, data_dir).select(*NUMERIC_FEATURES)
    return scaling.scaler_statistics(materialize(numeric_df))


def approx_train_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the training medians in a single pass (rank error within 0.01)."""
    return scaling.approx_medians(_train_inputs(spark, data_dir))


def median_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing numeric features in all dated rows with the exact training medians."""
    features_df = DEFAULT_SPLIT.assign(
        with_trailing_features(panel(spark, data_dir), ROW_ID)
    )
    df = materialize(features_df.select(ROW_ID, DATE, SPLIT, *NUMERIC_FEATURES))
    return scaling.NumericScaler.fit(_train(df)).impute(df).drop(DATE)


def model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return standardised numeric features, category codes and labels for all dated rows.

    Also saves the fitted preprocessor.
    """
    features_df = DEFAULT_SPLIT.assign(build_features(panel(spark, data_dir), ROW_ID))
    df = materialize(features_df.select(ROW_ID, DATE, SPLIT, *MODEL_INPUTS, LABEL))
    preprocessor = Preprocessor.fit(_train(df))
    preprocessor.save(spark, new_scratch_path(spark, "preprocessing"))
    return preprocessor.transform(df).select(ROW_ID, SPLIT, X_NUM, X_CAT, LABEL)


def request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each scoring request's eleven fields and list any that are missing or invalid."""
    parsed_df = parse_requests(table(spark, data_dir, "score_requests"))
    return parsed_df.select(REQUEST_ID, "is_valid", "bad_fields")


def request_model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform valid requests into model inputs with a saved and reloaded preprocessor."""
    path = new_scratch_path(spark, "preprocessing")
    Preprocessor.fit(materialize(_train_inputs(spark, data_dir))).save(spark, path)
    valid_df = parse_requests(table(spark, data_dir, "score_requests")).filter(
        "is_valid"
    )
    return (
        Preprocessor.load(spark, path)
        .transform(valid_df)
        .select(REQUEST_ID, X_NUM, X_CAT)
    )


def ordinal_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinal-encode the categories of all dated rows, using 0 for values unseen in training."""
    df = DEFAULT_SPLIT.assign(panel(spark, data_dir))
    encoder = categories.CategoryEncoder.fit(_train(df))
    return encoder.encode(df).select(ROW_ID, SPLIT, *encoder.code_columns)


def category_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each categorical feature's cardinality and its count of out-of-vocabulary rows."""
    return categories.category_cardinalities(
        DEFAULT_SPLIT.assign(panel(spark, data_dir))
    )


def nominal_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nominal levels of each categorical feature, with row counts per split."""
    return categories.nominal_levels(DEFAULT_SPLIT.assign(panel(spark, data_dir)))


def ordered_target_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode each dated row's categories using the training labels known by its date."""
    labeled_df = materialize(
        labeled_panel(spark, data_dir, keep=[NEXT_DATE, *CATEGORY_FEATURES])
    )
    encoded_columns = [f"{name}_stat" for name in CATEGORY_FEATURES]
    return with_ordered_target_statistics(labeled_df).select(
        ROW_ID, DATE, *encoded_columns
    )
