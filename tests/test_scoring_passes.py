"""Tests that model evaluation scores each row only once."""

from pyspark.sql import functions as F

from panelcast.columns import SCORE
from panelcast.operators.classification import roc_auc


def test_auc_computes_each_score_once_and_ignores_invalid_rows(spark):
    n_calls = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def score(row_id):
        n_calls.add(1)
        return float(row_id) if row_id < 6 else float("nan")

    df = spark.range(10).selectExpr(
        "id", "id div 8 AS part", "if(id = 0, 2, id % 2) AS y"
    )
    aucs = roc_auc(df.withColumn(SCORE, score("id")), by=["part"])
    assert aucs.collect() == [(0, 5, 0.5)]
    assert n_calls.value == 10
