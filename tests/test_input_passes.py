"""Tests for the number of input scans needed to build a training set."""

from panelcast.models.inputs import fit_inputs


def test_training_rows_are_counted_once_before_category_encoding(spark, monkeypatch):
    df = spark.range(100).selectExpr(
        "id", "1.0 AS x", "string(id % 3) AS kind", "id % 2 AS y"
    )
    count_calls, original_count = [], type(df).count

    def count_spy(counted_df):
        count_calls.append(counted_df.columns)
        return original_count(counted_df)

    monkeypatch.setattr(type(df), "count", count_spy)
    _, training_set = fit_inputs(df, "id", ["x"], ["kind"], scaled=False)
    assert count_calls == [["id", "x", "kind", "y"]]
    assert original_count(training_set.rows) == 100
