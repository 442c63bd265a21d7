"""Test that every pipeline stage is applied to typical, edge-case and empty input."""

import shutil

import pytest

import corpus_pipeline
from panelcast.sources.filesystem import list_names
from panelcast.sources.scratch import checkpoint_folder, materialize
from tests.helpers import assert_same_rows, create_df, read_stored_table

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def stage_results(spark, docs, data_dir):
    results = []
    for _, stage in corpus_pipeline.STAGES:
        results.append(docs := materialize(stage(spark, docs, data_dir)))
    return results


def test_all_stages_handle_empty_input(spark, tiny_market):
    results = stage_results(spark, create_df(spark, DOCUMENT_SCHEMA, []), tiny_market)
    assert all(result.isEmpty() for result in results)


def test_run_removes_low_quality_duplicate_and_contaminated_documents(
    spark, small_market
):
    mixed_pdf = corpus_pipeline.run(spark, small_market).toPandas().query("copy == 1")
    assert mixed_pdf.text.is_unique and len(mixed_pdf) > 400
    assert (
        mixed_pdf.merge(
            read_stored_table(small_market, "labels").to_pandas()
        ).quality.mean()
        > 0.98
    )
    for item in read_stored_table(small_market, "benchmark")["text"].to_pylist():
        assert not mixed_pdf.text.str.contains(item, regex=False).any()


def test_run_cleans_up_intermediate_checkpoints(spark, tiny_market):
    existing_entries = set(list_names(spark, checkpoint_folder(spark)))
    mixed_df = corpus_pipeline.run(spark, tiny_market)
    (result_dir,) = set(list_names(spark, checkpoint_folder(spark))) - existing_entries
    assert mixed_df.count() > 0 and all(
        result_dir in path for path in mixed_df.inputFiles()
    )


def test_interrupted_run_resumes_unless_input_changed(
    spark, tiny_market, tmp_path, monkeypatch
):
    for name in corpus_pipeline.INPUT_TABLES:
        shutil.copyfile(f"{tiny_market}/{name}.parquet", tmp_path / f"{name}.parquet")
    expected = corpus_pipeline.run(spark, tiny_market)
    stages = corpus_pipeline.STAGES

    def interrupt(*_):
        raise InterruptedError

    def run_only(*stage_indices):
        patched_stages = [
            (name, stage if n in stage_indices else interrupt)
            for n, (name, stage) in enumerate(stages)
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", patched_stages)
        return corpus_pipeline.run_with_checkpoints(
            spark, str(tmp_path), f"{tmp_path}/work"
        )

    with pytest.raises(InterruptedError):
        run_only(0, 1, 2)
    assert_same_rows(run_only(3, 4), expected)
    assert_same_rows(run_only(), expected)

    (tmp_path / "benchmark.parquet").touch()
    for stage_subset in ([1, 2, 3, 4], [0]):
        with pytest.raises(InterruptedError):
            run_only(*stage_subset)
