"""Model training, explanation and scoring queries. ``settings`` controls the model sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.columns import CATEGORY_FEATURES, FUTURE_RET, LABEL, SCORE
from panelcast.functions.scores import sigmoid, threshold_label
from panelcast.operators.normalize import EPOCH_NANOS
from panelcast.operators.reshape import literal_table
from panelcast.operators.splits import SPLIT
from panelcast.plans import scoring, training, walk_forward
from panelcast.plans.prepare import prepare_dataset
from panelcast.plans.research import run_research
from panelcast.plans.study import LATER_SPLITS, ModelSettings, Study
from panelcast.queries.settings import QUICK_MODELS
from panelcast.queries.tables import BAR_ID, ROW_ID, panel, table_path
from panelcast.sources.scratch import new_scratch_path


def _build_study(spark: SparkSession, data_dir: str) -> Study:
    return Study.of_panel(panel(spark, data_dir), ROW_ID)


def save_panel_ensemble(
    spark: SparkSession, data_dir: str, settings: ModelSettings = QUICK_MODELS
) -> str:
    """Train the ensemble with its default blend, save it, and return the model directory."""
    model_dir = new_scratch_path(spark, "ensemble")
    _build_study(spark, data_dir).fit_ensemble(settings).save(spark, model_dir)
    return model_dir


def logistic_baseline(
    spark: SparkSession, data_dir: str, settings: ModelSettings = QUICK_MODELS
) -> DataFrame:
    """Score the validation and test splits with logistic regression."""
    study = _build_study(spark, data_dir)
    scored = settings.logistic.fit(study.training).with_logit(
        study.inputs(*LATER_SPLITS)
    )
    return scored.select(ROW_ID, SPLIT, LABEL, "logit", sigmoid("logit").alias(SCORE))


def forest_baseline(
    spark: SparkSession, data_dir: str, settings: ModelSettings = QUICK_MODELS
) -> DataFrame:
    """Score the validation and test splits with a class-balanced random forest."""
    study = _build_study(spark, data_dir).for_trees()
    scored = settings.forest.fit(study.training).predict(study.inputs(*LATER_SPLITS))
    return scored.select(ROW_ID, SPLIT, LABEL, SCORE)


def boosted_baseline(
    spark: SparkSession, data_dir: str, settings: ModelSettings = QUICK_MODELS
) -> DataFrame:
    """Train and save the main boosted-tree model, and score the validation and test splits."""
    study = _build_study(spark, data_dir)
    output_dir = new_scratch_path(spark, "boosted")
    scored = training.train_boosted(
        study, output_dir, settings.boosting, with_curve=False
    )
    return scored.drop(FUTURE_RET)


def validation_curve(
    spark: SparkSession, data_dir: str, settings: ModelSettings = QUICK_MODELS
) -> DataFrame:
    """Return the validation AUC after each boosting round, to show where it plateaus."""
    study = _build_study(spark, data_dir)
    output_dir = new_scratch_path(spark, "validation-curve")
    return training.trace_boosting(study, output_dir, settings.boosting)


def direction_model(
    spark: SparkSession, data_dir: str, settings: ModelSettings = QUICK_MODELS
) -> DataFrame:
    """Score the validation and test splits with boosted trees that predict price direction.

    The target is a positive return rather than outperformance of the market.
    """
    study = _build_study(spark, data_dir).for_trees().of_direction()
    scored = settings.boosting.fit(study.training).predict(study.inputs(*LATER_SPLITS))
    return scored.select(
        ROW_ID, SPLIT, LABEL, SCORE, threshold_label(SCORE).alias("label")
    )


def ordered_target_boosting(
    spark: SparkSession, data_dir: str, settings: ModelSettings = QUICK_MODELS
) -> DataFrame:
    """Score the validation and test splits with boosted trees using ordered target encoding."""
    scored = _build_study(spark, data_dir).ordered_boosting_scores(settings.boosting)
    encoded_columns = [f"{name}_stat" for name in CATEGORY_FEATURES]
    return scored.select(ROW_ID, SPLIT, LABEL, *encoded_columns, SCORE)


def stock_code_ablation(
    spark: SparkSession, data_dir: str, settings: ModelSettings = QUICK_MODELS
) -> DataFrame:
    """Score all splits with boosted trees trained with and without the stock code feature."""
    scored, aucs = _build_study(spark, data_dir).stock_code_ablation(settings.boosting)
    training.report(aucs, f"{new_scratch_path(spark, 'ablation')}/auc.json")
    return scored


def walk_forward_scores(
    spark: SparkSession, data_dir: str, settings: ModelSettings = QUICK_MODELS
) -> DataFrame:
    """Score each half-year with boosted trees retrained on the labels available at its start."""
    return walk_forward.walk_forward_scores(
        _build_study(spark, data_dir), settings.boosting
    )


def neural_ensemble(
    spark: SparkSession, data_dir: str, settings: ModelSettings = QUICK_MODELS
) -> DataFrame:
    """Train and save the neural ensemble, and score the validation and test splits."""
    study = _build_study(spark, data_dir)
    output_dir = new_scratch_path(spark, "networks")
    scored = training.train_neural(study, output_dir, settings.neural)
    return scored.select(ROW_ID, SPLIT, LABEL, "member_outputs", "logit", SCORE)


def neural_training_loss(
    spark: SparkSession, data_dir: str, settings: ModelSettings = QUICK_MODELS
) -> DataFrame:
    """Return the neural ensemble's training loss per epoch (30 epochs by default)."""
    history = settings.neural.fit(_build_study(spark, data_dir).training).history
    epochs = [epoch._asdict() for epoch in history]
    return literal_table(spark, epochs, "epoch int, n_rows bigint, loss double")


def ensemble_experiment(
    spark: SparkSession, data_dir: str, settings: ModelSettings = QUICK_MODELS
) -> DataFrame:
    """Score the validation and test splits with trees, neural networks and their blend.

    The blend is tuned on the validation split.
    """
    return training.train_ensemble(
        spark,
        table_path(data_dir, "stock_panel"),
        new_scratch_path(spark, "ensemble-experiment"),
        row_id=ROW_ID,
        settings=settings,
    )


def trained_model_comparison(
    spark: SparkSession, data_dir: str, settings: ModelSettings = QUICK_MODELS
) -> DataFrame:
    """Train five model families and compare them and the blend on the test split."""
    study = _build_study(spark, data_dir)
    output_dir = new_scratch_path(spark, "model-comparison")
    return training.compare_families(study, output_dir, settings).drop("rank_ic_std")


def feature_attribution(
    spark: SparkSession, data_dir: str, settings: ModelSettings = QUICK_MODELS
) -> DataFrame:
    """Return the boosted model's feature contributions for each test prediction."""
    study = _build_study(spark, data_dir).for_trees()
    return study.explain(settings.boosting.fit(study.training))


def attribution_importance(
    spark: SparkSession, data_dir: str, settings: ModelSettings = QUICK_MODELS
) -> DataFrame:
    """Rank the boosted model's features by mean absolute contribution."""
    study = _build_study(spark, data_dir).for_trees()
    model = settings.boosting.fit(study.training)
    return training.explain_model(study, model, new_scratch_path(spark, "attribution"))


def batch_score(
    spark: SparkSession, data_dir: str, settings: ModelSettings = QUICK_MODELS
) -> DataFrame:
    """Score each valid request with the saved ensemble."""
    return scoring.score_requests(
        spark,
        save_panel_ensemble(spark, data_dir),
        table_path(data_dir, "score_requests"),
        new_scratch_path(spark, "scoring"),
    )


def daily_stock_picks(
    spark: SparkSession, data_dir: str, settings: ModelSettings = QUICK_MODELS
) -> DataFrame:
    """Score the latest trading day with the saved ensemble and flag the top quintile."""
    return scoring.pick_stocks(
        spark,
        save_panel_ensemble(spark, data_dir),
        table_path(data_dir, "stock_panel"),
        new_scratch_path(spark, "picks"),
        row_id=ROW_ID,
    )


def train_from_feed(
    spark: SparkSession, data_dir: str, settings: ModelSettings = QUICK_MODELS
) -> DataFrame:
    """Train trees on a vendor feed without row IDs, and score its validation and test splits."""
    return training.train_from_feed(
        spark,
        table_path(data_dir, "vendor_feed"),
        new_scratch_path(spark, "vendor-model"),
        settings=settings.boosting,
        date_format=EPOCH_NANOS,
    )


def score_feed(
    spark: SparkSession, data_dir: str, settings: ModelSettings = QUICK_MODELS
) -> DataFrame:
    """Score the vendor feed's full history with a saved ensemble trained on the price feed."""
    output_dir = new_scratch_path(spark, "feed-scoring")
    prepare_dataset(
        spark, table_path(data_dir, "price_bars"), output_dir, row_id=BAR_ID
    )
    Study.of_splits(spark, output_dir, BAR_ID).fit_ensemble(settings).save(
        spark, f"{output_dir}/model"
    )
    return scoring.score_feed(
        spark,
        f"{output_dir}/model",
        table_path(data_dir, "vendor_feed"),
        f"{output_dir}/scored",
        date_format=EPOCH_NANOS,
    )


def research_run(
    spark: SparkSession, data_dir: str, settings: ModelSettings = QUICK_MODELS
) -> DataFrame:
    """Run the full research pipeline on the raw price feed and return the model comparison."""
    return run_research(
        spark,
        table_path(data_dir, "price_bars"),
        new_scratch_path(spark, "research"),
        row_id=BAR_ID,
        settings=settings,
    )
