"""Test sharded BM25 search with pruning against brute-force scoring."""

import re
from collections import Counter
from math import log

import numpy as np
import pyarrow as pa
import pytest

from panelcast.llm import queries
from panelcast.llm.block_max_wand import SCORE_STEP, Segment, TopK
from panelcast.llm.bm25 import Bm25Index
from panelcast.llm.words import Words
from tests.helpers import create_df, read_stored_table
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    create_documents,
    generate_text,
    with_clashing_columns,
)

QUERY_SCHEMA = "query_id long, text string"


def tokenize(text):
    return re.findall(r"[^\W_]+", (text or "").casefold())


def assert_matches_brute_force(results_df, docs, query_rows, k):
    doc_term_freqs = [(doc_id, Counter(tokenize(text))) for doc_id, text in docs]
    doc_freq = Counter(term for _, tf in doc_term_freqs for term in tf)
    mean_length = sum(tf.total() for _, tf in doc_term_freqs) / len(doc_term_freqs)
    expected = []
    for query_id, text in sorted(query_rows):
        scored, terms = [], set(tokenize(text))
        for doc_id, tf in doc_term_freqs:
            norm = 1.2 * (0.25 + 0.75 * tf.total() / mean_length)
            term_scores = [
                log(1 + (len(doc_term_freqs) - doc_freq[t] + 0.5) / (doc_freq[t] + 0.5))
                * 2.2
                * tf[t]
                / (tf[t] + norm)
                for t in terms & tf.keys()
            ]
            scored += [(-sum(sorted(term_scores)), doc_id)] if term_scores else []
        expected += [
            (query_id, rank, d, -s) for rank, (s, d) in enumerate(sorted(scored)[:k], 1)
        ]
    rows = sorted(
        map(tuple, results_df.select("query_id", "rank", "doc_id", "score").collect())
    )
    assert [row[:3] for row in rows] == [row[:3] for row in expected]
    assert [row[3] for row in rows] == pytest.approx(
        [row[3] for row in expected], rel=1e-6
    )


def test_search_returns_exact_top_k_across_shards_and_blocks(spark, as_if_huge):
    docs = [(n, generate_text(n, 1 + n % 90)) for n in range(600)]
    docs += [(n, generate_text(0, 50)) for n in range(1000, 1300)] + [
        (7, generate_text(7, 8))
    ]
    docs += [(-1, None), (-2, "?!"), (-3, generate_text(1, 100_000) + " Needle.")]
    query_rows = [(n, generate_text(5000 + n, 1 + 9 * n)) for n in range(25)]
    query_rows += [
        (30, generate_text(0, 50)),
        (31, "NEEDLE"),
        (32, "absent"),
        (33, None),
        (34, generate_text(7, 8)),
    ]
    docs_df = with_clashing_columns(
        create_df(spark, DOCUMENT_SCHEMA, [*docs, (None, "needle")]), "score", "term"
    )
    index = Bm25Index.build(docs_df.repartition(6))
    queries_df = with_clashing_columns(
        create_df(spark, QUERY_SCHEMA, [*query_rows, query_rows[3], (None, "w1")]),
        "rank",
    )
    assert_matches_brute_force(
        index.search(queries_df, 5, shard_segments=3, block_terms=400),
        docs,
        query_rows,
        5,
    )
    assert index.search(create_df(spark, QUERY_SCHEMA, [])).collect() == []


@pytest.mark.parametrize("n_terms", [1, 3, 40])
def test_pruning_skips_most_documents_and_preserves_top_k(n_terms):
    words = Words.of(pa.array([generate_text(n, 5 + n % 200) for n in range(3000)]))
    lengths = words.per_text
    hashes = words.hashes()
    doc_indices = words.owners()
    norms = 0.3 + 0.9 * lengths / lengths.mean()
    segment_masks = [np.arange(3000) % 3 == n for n in range(3)]
    segments = [
        Segment.build(np.flatnonzero(m), lengths[m], norms[m], hashes[m[doc_indices]])
        for m in segment_masks
    ]
    n_scored = n_matching = 0
    for seed in range(20):
        terms = np.unique(np.random.default_rng(seed).choice(hashes, n_terms))
        counts = np.array(
            [np.bincount(doc_indices[hashes == t], minlength=3000) for t in terms]
        )
        weights = np.log1p(3000 / (counts > 0).sum(axis=1))
        quantized_scores = np.ceil(
            weights[:, None] * (counts / (counts + norms)) / SCORE_STEP
        ).sum(axis=0)
        top_k = TopK(10)
        for segment in segments:
            posting_lists = segment.locate(terms)
            segment.search(
                posting_lists[posting_lists >= 0], weights[posting_lists >= 0], top_k
            )
        assert (
            top_k.ids.tolist()
            == np.argsort(-quantized_scores, kind="stable")[:10].tolist()
        )
        n_scored = n_scored + top_k.n_scored
        n_matching = n_matching + np.count_nonzero(quantized_scores)
    assert n_scored < n_matching / 2


@pytest.mark.parametrize("texts", [[], [None, " "]])
def test_empty_or_blank_corpus_returns_no_results(spark, texts):
    index = Bm25Index.build(create_documents(spark, texts))
    assert index.search(create_df(spark, QUERY_SCHEMA, [(1, "word")])).collect() == []


def test_similar_documents_uses_every_hundredth_document_as_query(spark, small_market):
    docs = [
        (doc["doc_id"], doc["text"])
        for doc in read_stored_table(small_market, "documents").to_pylist()
    ]
    query_rows = [doc for doc in docs if doc[0] % 100 == 0]
    assert_matches_brute_force(
        queries.similar_documents(spark, small_market), docs, query_rows, 10
    )
