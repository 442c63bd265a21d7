"""Results stay the same when tasks are lost after they have done their work, and run again."""

import multiprocessing
import uuid
from concurrent.futures import ProcessPoolExecutor
from unittest.mock import patch

import pandas as pd
import pytest
from pyspark import TaskContext
from pyspark.sql import SparkSession

from panelcast.llm import queries
from panelcast.llm.shared_files import create_file

# The queries whose tasks write files of their own, or make random choices.
QUERIES = (
    queries.archived_pages,
    queries.language_model_scores,
    queries.similar_documents,
    queries.source_mix,
)


def fail_first_attempts(map_in_arrow, marks):
    """``mapInArrow`` whose tasks fail once, at their very end, and leave a mark when they do."""

    def replacement(df, compute, schema):
        def doomed(batches):
            yield from compute(batches)
            if TaskContext.get().attemptNumber() == 0:
                (marks / uuid.uuid4().hex).touch()
                raise RuntimeError("This task is lost on purpose")

        return map_in_arrow(df, doomed, schema)

    return replacement


def run_with_and_without_losses(data_dir, scratch):
    spark = (
        SparkSession.builder.master("local[4, 2]")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.checkpoint.dir", str(scratch / "checkpoints"))
        .config("spark.sql.warehouse.dir", str(scratch / "warehouse"))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("OFF")
    frames = type(spark.range(0))

    def result(query):
        return pd.DataFrame(sorted(query(spark, data_dir).collect()))

    outcomes = {}
    with spark:
        for query in QUERIES:
            (marks := scratch / query.__name__).mkdir()
            calm = result(query)
            lossy = fail_first_attempts(frames.mapInArrow, marks)
            with patch.object(frames, "mapInArrow", lossy):
                outcomes[query] = calm, result(query), len(list(marks.iterdir()))
    return outcomes


@pytest.fixture(scope="module")
def outcomes(tiny_market, tmp_path_factory):
    """The shared session never retries a task, so these runs get a process of their own."""
    scratch = tmp_path_factory.mktemp("retries")
    with ProcessPoolExecutor(1, multiprocessing.get_context("spawn")) as process:
        return process.submit(
            run_with_and_without_losses, tiny_market, scratch
        ).result()


@pytest.mark.parametrize("query", QUERIES)
def test_lost_tasks_change_no_result(outcomes, query):
    calm, retried, n_lost = outcomes[query]
    assert n_lost > 0 and len(calm) > 0
    pd.testing.assert_frame_equal(retried, calm, rtol=1e-9)


def test_a_failed_write_leaves_only_the_earlier_file(tmp_path):
    with create_file(f"{tmp_path}/part") as stream:
        stream.write(b"whole")
    with pytest.raises(RuntimeError), create_file(f"{tmp_path}/part") as stream:
        stream.write(b"half")
        raise RuntimeError
    assert [path.read_bytes() for path in tmp_path.iterdir()] == [b"whole"]
