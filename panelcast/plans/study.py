"""Model fitting on a panel's training split and scoring on its validation and test splits."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property, partial
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from panelcast.columns import (
    CATEGORY_FEATURES,
    DATE,
    LABEL,
    LABEL_COLUMNS,
    MODEL_INPUTS,
    NUMERIC_FEATURES,
    SCORE,
    STOCK,
)
from panelcast.concurrency import run_concurrently
from panelcast.models.attribution import shapley_contributions
from panelcast.models.ensemble import BOOSTED_PROB, NEURAL_PROB, Ensemble
from panelcast.models.inputs import (
    X_CAT,
    X_RAW,
    Preprocessor,
    TrainingSet,
    fit_inputs,
    checkpoint_shards,
    with_tree_inputs,
)
from panelcast.models.linear import LogisticSettings
from panelcast.models.neural import NeuralSettings
from panelcast.models.trees import (
    BoostedTrees,
    BoostingSettings,
    ForestSettings,
    TreeModel,
)
from panelcast.operators.blending import best_blend_weight
from panelcast.operators.classification import roc_auc
from panelcast.operators.features import build_features, drop_incomplete_rows
from panelcast.operators.labels import NEXT_DATE, with_direction_label
from panelcast.operators.reshape import union_with_source, fill_missing_keys
from panelcast.operators.row_keys import ensure_row_key
from panelcast.operators.splits import (
    DEFAULT_SPLIT,
    SPLIT,
    SPLIT_NAMES,
    TimeSplit,
    check_split_names,
)
from panelcast.operators.target_encoding import (
    with_ordered_target_statistics,
    with_train_label_mean,
)
from panelcast.sources.files import read_table
from panelcast.sources.scratch import lasting_tables, materialize

LATER_SPLITS = ("valid", "test")
MODEL_FAMILIES = ("logistic", "forest", "boosted", "ordered_boosted", "neural")


@dataclass(frozen=True)
class ModelSettings:
    """Hyperparameters for each model family."""

    boosting: BoostingSettings = BoostingSettings()
    neural: NeuralSettings = NeuralSettings()
    forest: ForestSettings = ForestSettings()
    logistic: LogisticSettings = LogisticSettings()


DEFAULT_SETTINGS = ModelSettings()


def study_features(
    panel: DataFrame, row_id: str, split: TimeSplit = DEFAULT_SPLIT
) -> DataFrame:
    """Return keys, model inputs, labels and ``split`` for a normalized panel, excluding null dates.

    Rows are sorted by split within partitions so that, once written, a scan of one split can skip
    the others. A date filter would not allow this: Spark does no data skipping on TIMESTAMP_NTZ.
    """
    features = build_features(panel, row_id, keep_next_date=True)
    features = features.select(
        row_id, DATE, STOCK, *MODEL_INPUTS, *LABEL_COLUMNS, NEXT_DATE
    )
    return split.assign(features).sortWithinPartitions(SPLIT)


@dataclass(frozen=True)
class Study:
    """The materialized ``study_features`` for one panel and time split.

    Models are fitted on complete training rows only. All model families share one preprocessor,
    which is fitted lazily on first use and cached.
    """

    features: DataFrame
    row_id: str | None
    split: TimeSplit = DEFAULT_SPLIT
    numeric: Sequence[str] = NUMERIC_FEATURES
    scaled: bool = True
    _fitting: Lock = field(default_factory=Lock, init=False, repr=False, compare=False)

    @classmethod
    def of_panel(
        cls,
        panel: DataFrame,
        row_id: str | None = None,
        split: TimeSplit = DEFAULT_SPLIT,
    ) -> Study:
        """Create a study by building and materializing the features of a normalized panel.

        ``row_id`` must be unique. If omitted, ``ensure_row_key`` generates a key.
        """
        panel, row_id = ensure_row_key(panel, row_id)
        return cls(materialize(study_features(panel, row_id, split)), row_id, split)

    @classmethod
    def of_splits(
        cls, spark: SparkSession, dataset_dir: str, row_id: str | None = None
    ) -> Study:
        """Load the splits written by ``prepare_dataset`` for fitting and scoring as is."""
        splits = {
            name: read_table(spark, f"{dataset_dir}/{name}") for name in SPLIT_NAMES
        }
        return cls(union_with_source(splits, SPLIT), row_id)

    def for_trees(self) -> Study:
        """Return this study without median imputation and scaling, which tree models do not need."""
        return replace(self, scaled=False) if self.scaled else self

    def of_direction(self) -> Study:
        """Return a copy whose label ``y`` indicates whether the stock price rises."""
        return replace(self, features=with_direction_label(self.features))

    def with_stock_identity(self) -> Study:
        """Return a copy with the target-encoded stock code as an additional feature."""
        features = with_train_label_mean(self.features, self.rows("train"), STOCK)
        return replace(
            self, features=features, numeric=[*self.numeric, f"{STOCK}_stat"]
        )

    def rows(self, *splits: str) -> DataFrame:
        """Return the complete rows in the given splits."""
        check_split_names(splits)
        return drop_incomplete_rows(self.features).filter(
            self.features[SPLIT].isin(*splits)
        )

    @cached_property
    def _fitted(self) -> tuple[Preprocessor, TrainingSet]:
        with lasting_tables():
            return fit_inputs(
                self.rows("train"), self.row_id, self.numeric, scaled=self.scaled
            )

    @property
    def preprocessor(self) -> Preprocessor:
        with self._fitting:
            return self._fitted[0]

    @property
    def training(self) -> TrainingSet:
        with self._fitting:
            return self._fitted[1]

    def inputs(self, *splits: str) -> DataFrame:
        """Return the preprocessed rows in the given splits, ready for any model's ``predict``."""
        return self.preprocessor.transform(self.rows(*splits))

    def fit_ensemble(self, settings: ModelSettings = DEFAULT_SETTINGS) -> Ensemble:
        """Fit the boosted trees and neural networks concurrently, using the default blend weight."""
        fit_tasks = [
            partial(estimator.fit, self.training)
            for estimator in (settings.boosting, settings.neural)
        ]
        return Ensemble(
            self.preprocessor, *run_concurrently(self.features.sparkSession, fit_tasks)
        )

    def tune_blend(self, ensemble: Ensemble) -> Ensemble:
        """Return a copy of the ensemble with its blend weight tuned on the validation split."""
        scored = ensemble.score(self.rows("valid"))
        return replace(
            ensemble, weight=best_blend_weight(scored, BOOSTED_PROB, NEURAL_PROB)
        )

    def validation_curve(self, model: BoostedTrees) -> DataFrame:
        """Compute the validation AUC after each boosting round."""
        inputs = self.inputs("valid").select(X_RAW, X_CAT, LABEL)
        staged = model.staged_predict(inputs, copies="n_copies")
        aucs = roc_auc(staged, by=["n_rounds"], copies="n_copies")
        return fill_missing_keys(
            aucs, "n_rounds", range(1, model.n_rounds + 1), {"n_rows": 0}
        )

    def explain(self, model: TreeModel, **shapley_options: int) -> DataFrame:
        """Compute feature attributions for every test row using ``shapley_contributions``."""
        feature_names = [*self.numeric, *CATEGORY_FEATURES]
        inputs = self.inputs("test")
        return shapley_contributions(
            model, self.training, inputs, self.row_id, feature_names, **shapley_options
        )

    def ordered_boosting_scores(
        self, settings: BoostingSettings, output_col: str = SCORE
    ) -> DataFrame:
        """Fit boosted trees with ordered target encoding and score the validation and test rows."""
        encoded = with_ordered_target_statistics(self.features, split=self.split)
        numeric_cols = [
            *self.numeric,
            *[f"{feature}_stat" for feature in CATEGORY_FEATURES],
        ]
        study = replace(self, features=with_tree_inputs(encoded, numeric_cols))
        train = study.rows("train").select(self.row_id, X_RAW, X_CAT, LABEL)
        model = settings.fit(
            TrainingSet(checkpoint_shards(train, self.row_id), len(numeric_cols))
        )
        return model.predict(study.rows(*LATER_SPLITS), output_col).drop(X_RAW, X_CAT)

    def family_scores(
        self, family: str, settings: ModelSettings = DEFAULT_SETTINGS
    ) -> DataFrame:
        """Fit one of ``MODEL_FAMILIES`` and score the validation and test rows.

        The score column is named after the model family.
        """
        if family == "ordered_boosted":
            return self.ordered_boosting_scores(settings.boosting, family)
        estimators = {
            "logistic": settings.logistic,
            "forest": settings.forest,
            "boosted": settings.boosting,
            "neural": settings.neural,
        }
        return (
            estimators[family]
            .fit(self.training)
            .predict(self.inputs(*LATER_SPLITS), family)
        )

    def stock_code_ablation(
        self, settings: BoostingSettings
    ) -> tuple[DataFrame, DataFrame]:
        """Fit identically configured boosted trees with and without the stock code feature.

        Returns ``prob_without`` and ``prob_with`` for the rows of all splits, and both models'
        AUC per split. A training gain that disappears on held-out splits indicates overfitting.
        """
        baseline = self.for_trees()
        augmented = baseline.with_stock_identity()
        fit_tasks = [
            lambda: settings.fit(baseline.training),
            lambda: settings.fit(augmented.training),
        ]
        baseline_model, augmented_model = run_concurrently(
            self.features.sparkSession, fit_tasks
        )
        scored = augmented_model.predict(augmented.inputs(*SPLIT_NAMES), "prob_with")
        scored = baseline_model.predict(
            baseline.preprocessor.transform(scored), "prob_without"
        )
        score_cols = ["prob_without", "prob_with"]
        scored = materialize(
            scored.select(self.row_id, STOCK, SPLIT, LABEL, *score_cols)
        )
        by_model = scored.unpivot([SPLIT, LABEL], score_cols, "model", SCORE)
        return scored, roc_auc(by_model, by=["model", SPLIT])
