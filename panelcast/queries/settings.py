"""Default model hyperparameters for the built-in queries.

Boosting runs several Spark jobs per tree, so by default the queries train small models and search
a subset of each hyperparameter grid. The jobs in ``panelcast.plans`` and the CLI default to
full-size models.
"""

from __future__ import annotations

from dataclasses import replace

from panelcast.models.trees import UNLIMITED, BoostingSettings, ForestSettings
from panelcast.models.tuning import BALANCED_BOOSTING, BOOSTED_GRID, FOREST_GRID
from panelcast.plans.study import ModelSettings

QUICK_FOREST = ForestSettings(n_trees=50, max_depth=8, min_split_rows=20)
QUICK_BALANCED_BOOSTING = replace(BALANCED_BOOSTING, n_rounds=30)
QUICK_MODELS = ModelSettings(
    boosting=BoostingSettings(n_rounds=30), forest=QUICK_FOREST
)

QUICK_BOOSTED_GRID = BOOSTED_GRID.with_choices(
    n_rounds=[50, 100],
    learning_rate=[0.1],
    max_leaves=[15, 31],
    max_depth=[UNLIMITED],
    min_leaf_rows=[20],
)
QUICK_FOREST_GRID = FOREST_GRID.with_choices(
    n_trees=[50], max_depth=[10], min_split_rows=[9]
)
