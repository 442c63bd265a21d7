"""Test source targets against iterative budget reallocation, and check pivotal rounding."""

import random
from collections import Counter

import pytest

from panelcast.llm import queries
from panelcast.llm.mixing import CorpusMix
from tests.helpers import assert_same_rows, create_df, read_stored_table
from tests.llm.corpus import reference_tokenize, collect_sorted, with_clashing_columns

DOCUMENT_SCHEMA = "doc_id long, text string, source string"


def reference_source_targets(sizes, weights, budget, max_repeats):
    targets = dict.fromkeys(sizes, 0.0)
    uncapped, remaining_budget = {s for s in sizes if weights.get(s)}, budget * sum(
        sizes.values()
    )
    while uncapped:
        total_weight = sum(weights[source] for source in uncapped)
        targets |= {
            source: remaining_budget * weights[source] / total_weight
            for source in uncapped
        }
        over_cap = {s for s in uncapped if targets[s] > max_repeats * sizes[s]}
        if not over_cap:
            break
        targets |= {source: max_repeats * sizes[source] for source in over_cap}
        uncapped, remaining_budget = uncapped - over_cap, remaining_budget - sum(
            targets[s] for s in over_cap
        )
    return targets


def assert_mix_matches_targets(report, weights=None, budget=1.0, max_repeats=3):
    sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    for row in report:
        sizes[row["source"]] += row["size"]
        sampled_sizes[row["source"]] += row["taken"]
        max_doc_sizes[row["source"]] = max(max_doc_sizes[row["source"]], row["size"])
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = weights or {
        source: (5, 2, 1)[n % 3] for n, source in enumerate(sorted_sources)
    }
    targets = reference_source_targets(sizes, weights, budget, max_repeats)
    for row in report:
        assert row["source_size"] == sizes[row["source"]]
        assert row["target"] == pytest.approx(targets[row["source"]], rel=1e-12)
        assert row["taken"] == row["copies"] * row["size"] <= max_repeats * row["size"]
        assert (
            not row["size"]
            or abs(row["copies"] - row["target"] / row["source_size"]) < 1
        )
    for source, target in targets.items():
        assert abs(sampled_sizes[source] - target) <= max_doc_sizes[source] / 2 + 1e-6


def make_edge_case_rows():
    rng = random.Random(0)
    sources = ["hot"] * 300 + ["", "Z", "a", "😀", "\uffee", None] * 30 + ["B", "tiny"]
    rows = [(n, "w\n" * rng.randint(1, 40), source) for n, source in enumerate(sources)]
    return [*rows, (900, None, "hot"), (901, " ", "void"), (None, "w " * 100, "a")]


def test_deep_tree_meets_capped_targets_regardless_of_partitioning(spark, as_if_huge):
    docs = with_clashing_columns(
        create_df(spark, DOCUMENT_SCHEMA, make_edge_case_rows()),
        "size",
        "copies",
        "copy",
    )
    mix = CorpusMix.plan(docs, (5, 2, 1), fan_in=8)
    report = collect_sorted(mix.report())
    assert len(report) == len(make_edge_case_rows())
    assert_mix_matches_targets(report)
    assert_same_rows(
        CorpusMix.plan(docs.repartition(5), (5, 2, 1), fan_in=8).report(), mix.report()
    )
    mixed_df = mix.apply(docs)
    assert mixed_df.columns == docs.columns
    expected = [(row["doc_id"], n + 1) for row in report for n in range(row["copies"])]
    assert Counter(
        (row["doc_id"], row["copy"]) for row in collect_sorted(mixed_df)
    ) == Counter(expected)


@pytest.mark.parametrize("budget", [0.3, 9.0])
def test_named_weights_exclude_unlisted_sources(spark, budget):
    weights = {"hot": 1, None: 2.5, "tiny": 4, "absent": 7, "a": 0}
    docs = create_df(
        spark, DOCUMENT_SCHEMA, [*make_edge_case_rows(), (902, "w " * 300_000, "Z")]
    )
    report = CorpusMix.plan(docs, weights, budget=budget / 30, max_repeats=2).report()
    assert_mix_matches_targets(collect_sorted(report), weights, budget / 30, 2)


def test_sampling_probability_is_independent_of_document_length(spark):
    docs = create_df(
        spark,
        DOCUMENT_SCHEMA,
        [(n, "w " * (1, 7, 30)[n % 3], "only") for n in range(9000)],
    )
    report = CorpusMix.plan(docs, [1], budget=0.3, fan_in=100).report().toPandas()
    assert list(report.groupby("size").copies.mean()) == pytest.approx(
        [0.3] * 3, abs=0.025
    )
    assert abs(report.taken.sum() - report.target[0]) <= 15


def test_duplicates_are_sampled_together_and_empty_plan_returns_no_rows(spark):
    docs = create_df(
        spark, DOCUMENT_SCHEMA, [(1, "a b", "s"), (1, "a b", "s"), (2, "a b c d", "s")]
    )
    sampled_sizes = [
        row["taken"]
        for row in collect_sorted(CorpusMix.plan(docs, [1], budget=0.5).report())
    ]
    assert sampled_sizes in ([2, 2, 0], [0, 0, 4])
    empty_mix = CorpusMix.plan(create_df(spark, DOCUMENT_SCHEMA, []), [1])
    assert empty_mix.report().collect() == empty_mix.apply(docs).collect() == []


def test_source_mix_reports_all_documents_and_meets_targets(spark, small_market):
    report = collect_sorted(queries.source_mix(spark, small_market))
    texts = (
        read_stored_table(small_market, "documents")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    assert [row["size"] for row in report] == [
        len(reference_tokenize(text)) for text in texts
    ]
    assert_mix_matches_targets(report)
