"""Test SimHash fingerprints and near-duplicate groups against an all-pairs reference."""

import random

import numpy as np
import pytest
import xxhash

from panelcast.llm import queries
from panelcast.llm.components import connected_components
from panelcast.llm.simhash import (
    drop_near_duplicates,
    near_duplicate_groups,
    with_group_minimum,
)
from tests.helpers import column, create_df, read_stored_table
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    create_documents,
    reference_tokenize,
    generate_text,
    collect_sorted,
    with_clashing_columns,
)


def reference_fingerprint(text):
    words = reference_tokenize(text)
    shingles = [
        " ".join(words[n : n + 4]) for n in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_connected_components(fingerprints, max_distance):
    """Return the smallest index in each fingerprint's connected component.

    Two fingerprints share an edge if their Hamming distance is at most ``max_distance``.
    """
    component_ids = {}
    for root in range(len(fingerprints)):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                distances = (
                    (fingerprints[node] ^ other).bit_count() for other in fingerprints
                )
                stack += [
                    n
                    for n, distance in enumerate(distances)
                    if distance <= max_distance
                ]
    return [component_ids[node] for node in range(len(fingerprints))]


def test_fingerprints_match_reference_for_edge_cases_and_long_texts(spark):
    long_text = generate_text(1, 150_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c d e",
        "a a a a a a a b",
        long_text,
        long_text.upper() + " end",
    ]
    docs = with_clashing_columns(
        create_documents(spark, texts), "fingerprint", "component_id"
    )
    rows = collect_sorted(near_duplicate_groups(docs))
    expected = [reference_fingerprint(text) for text in texts]
    assert [row["fingerprint"] % 2**64 for row in rows] == expected
    assert [row["component_id"] for row in rows] == reference_connected_components(
        expected, 4
    )
    assert rows[-1]["component_id"] == rows[-2]["doc_id"]


@pytest.mark.parametrize("max_distance", [1, 4, 7])
def test_groups_match_reference_for_chains_and_skewed_buckets(spark, max_distance):
    rng = random.Random(max_distance)

    def flip_bits(value, n_bits, positions=range(64)):
        return value ^ sum(1 << bit for bit in rng.sample(positions, n_bits))

    fingerprints = [2**64 - 1]
    for _ in range(400):
        fingerprints.append(
            flip_bits(
                fingerprints[-1], rng.choice([max_distance] * 3 + [0, max_distance + 1])
            )
        )
    fingerprints += [flip_bits(0, rng.randrange(9), range(30, 64)) for _ in range(250)]
    rng.shuffle(fingerprints)
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    fingerprints_df = create_df(
        spark, "doc_id long, fingerprint long", list(enumerate(signed))
    )
    grouped_df = with_group_minimum(
        fingerprints_df, "doc_id", "least", max_distance, cell_size=32
    )
    assert column(grouped_df, "least", "doc_id") == reference_connected_components(
        fingerprints, max_distance
    )


def test_connected_components_merge_across_tasks(spark, as_if_huge):
    chain = [(n, n + 1) for n in range(-300, 0)]
    star = [(1000, n) for n in range(1001, 1400)]
    edges_df = create_df(
        spark, "a long, b long", [*chain, *star, *star, (5000, 5001), (7, 7)]
    )
    roots = dict(connected_components(edges_df, task_links=50).table.collect())
    root_sets = [
        {roots[n] for edge in subgraph for n in edge}
        for subgraph in (chain, star, [(5000, 5001)])
    ]
    assert [len(root_set) for root_set in root_sets] == [1, 1, 1]
    assert len(set(roots.values())) == 4


def test_deduplication_keeps_one_row_per_group(spark, as_if_huge):
    frequent_text, near_dup_text, exact_dup_text, null_id_text = (
        generate_text(seed, 2000) for seed in range(4)
    )
    rows = [(n, frequent_text) for n in range(10, 310)] + [
        (None, frequent_text),
        (3, near_dup_text),
        (4, near_dup_text + " x"),
    ]
    rows += (
        [(5, exact_dup_text)] * 3
        + [(None, null_id_text)] * 2
        + [(1, None), (1, ""), (2, " ")]
    )
    docs = with_clashing_columns(
        create_df(spark, DOCUMENT_SCHEMA, rows), "member", "stays", "content"
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert column(deduplicated_df, "doc_id", "doc_id") == [1, 3, 5, 10, None]


def test_deduplication_handles_empty_input(spark):
    assert drop_near_duplicates(create_documents(spark, [])).collect() == []


def test_simhash_groups_match_all_pairs_reference(spark, small_market):
    docs = read_stored_table(small_market, "documents").sort_by("doc_id").to_pydict()
    expected = [reference_fingerprint(text) for text in docs["text"]]
    rows = collect_sorted(queries.simhash_groups(spark, small_market))
    assert [row["fingerprint"] for row in rows] == [
        f"{value:016x}" for value in expected
    ]
    min_doc_ids = [
        docs["doc_id"][root] for root in reference_connected_components(expected, 4)
    ]
    assert [row["component_id"] for row in rows] == min_doc_ids != docs["doc_id"]
