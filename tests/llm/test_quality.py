"""Test the k-NN quality classifier against brute-force search and held-out labels."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from panelcast.llm import queries
from panelcast.llm.quality import NeighbourClassifier
from tests.helpers import (
    column,
    create_df,
    pairwise_auc,
    physical_plan,
    read_stored_table,
)
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    create_documents,
    generate_text,
    with_clashing_columns,
)

LABEL_SCHEMA = "doc_id long, quality int"


def make_example(n):
    """Generate the nth example text, corrupting every third one to make it low quality."""
    text = generate_text(n, 30 + n)
    return text if n % 3 else text.upper().replace(" ", "!! ")


@pytest.fixture(scope="module")
def model(spark):
    rows = [(n, make_example(n)) for n in range(90)]
    docs = create_df(
        spark,
        DOCUMENT_SCHEMA,
        [*rows, *rows[:9], (None, "no id"), (90, "unlabelled"), (91, None)],
    )
    label_rows = [(n, int(n % 3 > 0)) for n in range(90)]
    labels = create_df(
        spark,
        LABEL_SCHEMA,
        [*label_rows, *label_rows[:5], (None, 0), (90, None), (91, 7), (500, 0)],
    )
    docs, labels = (
        with_clashing_columns(df, "label", "vector") for df in (docs, labels)
    )
    return NeighbourClassifier.fit(
        docs, labels, max_examples=60, n_dimensions=16, n_neighbours=5
    )


def test_max_examples_limits_model_size(model):
    assert model.vectors.shape == (60, 16)
    assert set(model.labels) == {0, 1}


def test_scores_match_weighted_vote_of_exact_nearest_neighbours(spark, model):
    texts = [
        f"{make_example(300)[: 40 * n]} {make_example(301)[: 1200 - 40 * n]}"
        for n in range(30)
    ]
    expected = []
    for similarities in model.space.embed(pa.array(texts)) @ model.vectors.T:
        nearest = np.argsort(-similarities)[:5]
        expected.append(
            np.average(model.labels[nearest], weights=similarities[nearest])
        )
    scored_df = model.score(create_documents(spark, texts))
    assert column(scored_df, "score", "doc_id") == pytest.approx(expected, abs=1e-5)
    assert (expected[0], expected[-1]) == (1, 0)
    assert "Exchange" not in physical_plan(scored_df)


def test_scores_edge_cases_and_does_not_truncate_long_texts(spark, model):
    text_with_corrupted_tail = generate_text(1, 5000) + " " + make_example(300) * 1000
    texts = [*EDGE_CASE_TEXTS, text_with_corrupted_tail, text_with_corrupted_tail]
    docs = with_clashing_columns(create_documents(spark, texts), "score")
    scores = column(model.score(docs), "score", "doc_id")
    assert scores[:3] == [model.labels.mean()] * 3
    assert all(0 <= score <= 1 for score in scores)
    assert scores[-2:] == [0, 0]


def test_tied_neighbours_all_vote(spark):
    docs = create_documents(spark, ["the same words"] * 4 + [None])
    labels = create_df(spark, LABEL_SCHEMA, [(0, 0), (1, 1), (2, 1), (3, 1), (4, 0)])
    model = NeighbourClassifier.fit(docs, labels, n_neighbours=1, n_dimensions=4)
    assert column(model.score(docs), "score", "doc_id") == pytest.approx(
        [0.75] * 4 + [0.6]
    )


def test_score_defaults_to_half_without_training_examples(spark):
    model = NeighbourClassifier.fit(
        create_documents(spark, []), create_df(spark, LABEL_SCHEMA, []), n_dimensions=4
    )
    assert column(model.score(create_documents(spark, ["text"])), "score") == [0.5]
    assert model.score(create_documents(spark, [])).collect() == []


def test_quality_scores_are_accurate_on_held_out_labels(spark, small_market):
    scores = queries.quality_scores(spark, small_market).toPandas()
    assert list(scores.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in scores.doc_id
    ]
    assert (scores.predicted == (scores.score >= 0.3)).all()
    held_out = scores[scores.held_out].merge(
        read_stored_table(small_market, "labels").to_pandas()
    )
    assert (held_out.predicted == held_out.quality).mean() >= 0.95
    assert pairwise_auc(held_out.quality, held_out.score) >= 0.97
