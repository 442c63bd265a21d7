"""Tests that the validation curve aggregates rows with identical leaf assignments."""

from panelcast.models.inputs import TrainingSet, checkpoint_shards, with_tree_inputs
from panelcast.models.trees import BoostingSettings
from panelcast.operators.classification import roc_auc
from tests.helpers import column


def test_aggregating_rows_preserves_validation_curve(spark):
    df = spark.range(3000).selectExpr("id", "bigint(pmod(hash(id), 3000) < id) AS y")
    training_set = TrainingSet(checkpoint_shards(with_tree_inputs(df, ["id"]), "id"), 1)
    model = BoostingSettings(n_rounds=3, max_leaves=4).fit(training_set)
    inputs_df = training_set.rows.drop("id")
    aggregated_df = model.staged_predict(inputs_df, copies="n_copies")
    assert aggregated_df.count() <= 3 * 2 * 10

    curve = roc_auc(aggregated_df, by=["n_rounds"], copies="n_copies").collect()
    assert sorted(curve) == sorted(
        roc_auc(model.staged_predict(inputs_df), by=["n_rounds"]).collect()
    )
    assert [row.n_rows for row in curve] == [3000] * 3


def test_checkpoint_shards_sorts_by_struct_key(spark):
    df = spark.range(500).selectExpr(
        "id", "struct(hash(id) % 9 AS kind, -id AS copy) AS key"
    )
    expected_df = df.repartition(2, "key").sortWithinPartitions("key")
    assert column(checkpoint_shards(df, "key"), "id") == column(expected_df, "id")
