"""Scoring ensemble: preprocessing, boosted trees, neural networks and their blend weight."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from panelcast.functions.scores import TREE_WEIGHT
from panelcast.models.inputs import INPUT_ARRAYS, Preprocessor
from panelcast.models.neural import NeuralEnsemble
from panelcast.models.trees import BoostedTrees
from panelcast.operators.blending import with_blend
from panelcast.sources import filesystem

BOOSTED_PROB = "boosted_prob"
NEURAL_PROB = "neural_prob"


@dataclass(frozen=True)
class Ensemble:
    """Fitted preprocessor and models that map the eleven features to a blended probability."""

    preprocessor: Preprocessor
    trees: BoostedTrees
    networks: NeuralEnsemble
    weight: float = TREE_WEIGHT
    version: str = "tree_net_blend_v1"

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``boosted_prob``, ``neural_prob``, their blend ``prob_up`` and its ``label``."""
        features_df = self.preprocessor.transform(df)
        scored_df = self.networks.predict(
            self.trees.predict(features_df, BOOSTED_PROB), NEURAL_PROB
        )
        return with_blend(
            scored_df.drop(*INPUT_ARRAYS), BOOSTED_PROB, NEURAL_PROB, self.weight
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Overwrite the model directory. It cannot be loaded until all components are written."""
        manifest_path = f"{path}/ensemble.json"
        filesystem.write_json(spark, manifest_path, None)
        self.preprocessor.save(spark, f"{path}/preprocessing")
        self.trees.save(f"{path}/trees")
        self.networks.save(spark, f"{path}/networks.json")
        filesystem.write_json(
            spark, manifest_path, {"weight": self.weight, "version": self.version}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Ensemble:
        manifest = filesystem.read_marker(spark, f"{path}/ensemble.json")
        if manifest is None:
            raise FileNotFoundError(f"No completely saved ensemble at {path}")
        return cls(
            Preprocessor.load(spark, f"{path}/preprocessing"),
            BoostedTrees.load(f"{path}/trees"),
            NeuralEnsemble.load(spark, f"{path}/networks.json"),
            **manifest,
        )
