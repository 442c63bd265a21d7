"""Test spaced-seed overlap detection against brute-force comparison of all windows."""

import random
from itertools import combinations

import pytest

from panelcast.llm import queries
from panelcast.llm.decontamination import (
    SpacedSeeds,
    drop_contaminated,
    with_benchmark_overlaps,
)
from tests.helpers import column, create_df, read_stored_table
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    create_documents,
    generate_text,
    collect_sorted,
    with_clashing_columns,
)

ITEM_SCHEMA = "item_id long, text string"


@pytest.mark.parametrize(
    "seeds", [SpacedSeeds(), SpacedSeeds(20, 4), SpacedSeeds(8, 0)]
)
def test_seed_masks_tolerate_all_allowed_substitutions(seeds):
    for substituted_positions in combinations(range(seeds.window), seeds.substitutions):
        assert any(set(substituted_positions).isdisjoint(mask) for mask in seeds.masks)


def contaminated_word_positions(text, items):
    words, positions = text.split(), set()
    for item in (item.split() for item in items):
        size, max_substitutions = (13, 2) if len(item) >= 13 else (len(item), 0)
        for item_window in (
            item[n : n + size] for n in range(len(item) - size + 1) if size >= 8
        ):
            for start in range(len(words) - size + 1):
                if (
                    sum(map(str.__ne__, item_window, words[start : start + size]))
                    <= max_substitutions
                ):
                    positions.update(range(start, start + size))
    return sorted(positions)


def test_overlaps_match_brute_force(spark, as_if_huge):
    rng = random.Random(0)
    items = [
        generate_text(100 + n, size, 40)
        for n, size in enumerate([5, 8, 12, 13, 14, 25, 40])
    ]
    texts = []
    for n in range(200):
        leaked_words = rng.choice(items).split()[rng.choice([0, 0, 0, 1, 5]) :]
        leaked_words = [
            "other" if rng.random() < n % 4 / 10 else word for word in leaked_words
        ]
        padding = [
            generate_text(n + seed_offset, rng.choice([0, 3, 20]), 40)
            for seed_offset in (1000, 2000)
        ]
        texts.append(
            " ".join(
                [padding[0], *leaked_words, padding[1], *leaked_words * (n % 5 == 0)]
            )
        )
    benchmark = create_df(spark, ITEM_SCHEMA, list(enumerate(items)))
    overlaps_df = with_benchmark_overlaps(create_documents(spark, texts), benchmark)
    overlaps = column(overlaps_df, "overlaps", "doc_id")
    positions = [
        [pos for s in spans for pos in range(s["start"], s["end"])]
        for spans in overlaps
    ]
    assert positions == [contaminated_word_positions(text, items) for text in texts]
    assert 50 < sum(map(bool, positions)) < 150


def test_handles_edge_cases_reformatted_items_and_skew(spark):
    item = "Die Straße " + generate_text(1, 20)
    clean_text = generate_text(2, 200_000)
    items = [
        (9, item),
        (4, item),
        (4, item),
        (5, None),
        (6, ""),
        (None, generate_text(3, 15)),
    ]
    benchmark = with_clashing_columns(
        create_df(spark, ITEM_SCHEMA, items), "words", "seed"
    )
    rows = [
        (0, f"{clean_text} {item}"),
        (1, "“" + item.upper().replace(" ", ",\n") + "”"),
    ]
    rows += [
        (2, generate_text(3, 15)),
        (3, clean_text),
        *[(4, text) for text in EDGE_CASE_TEXTS],
        (None, "kept"),
    ]
    rows += [(None, item)] + [(5 + n // 2, f"page {n // 2} {item}") for n in range(200)]
    docs = with_clashing_columns(
        create_df(spark, DOCUMENT_SCHEMA, rows), "overlaps", "_overlaps", "content"
    )
    overlaps = [
        row["overlaps"]
        for row in collect_sorted(with_benchmark_overlaps(docs, benchmark))
    ]
    assert len(overlaps) == len(rows)
    assert overlaps[0] == [{"start": 200_000, "end": 200_022, "item_ids": [4]}]
    assert overlaps[1] == [{"start": 0, "end": 22, "item_ids": [4]}]
    assert overlaps[2] == [{"start": 0, "end": 15, "item_ids": []}]
    decontaminated_df = drop_contaminated(docs, benchmark)
    assert decontaminated_df.columns == docs.columns
    assert column(decontaminated_df, "doc_id", "doc_id") == [
        3,
        *[4] * len(EDGE_CASE_TEXTS),
        None,
    ]


def test_handles_empty_benchmark_or_corpus(spark):
    text = generate_text(1, 30)
    assert (
        drop_contaminated(
            create_documents(spark, [text]), create_df(spark, ITEM_SCHEMA, [])
        ).count()
        == 1
    )
    assert (
        drop_contaminated(
            create_documents(spark, []), create_df(spark, ITEM_SCHEMA, [(1, text)])
        ).count()
        == 0
    )


def test_benchmark_overlaps_flags_contaminated_documents(spark, small_market):
    items = read_stored_table(small_market, "benchmark").sort_by("item_id").to_pylist()
    texts = (
        read_stored_table(small_market, "documents")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    expected_item_ids = [
        [i["item_id"] for i in items if i["text"].casefold() in t.casefold()]
        for t in texts
    ]
    rows = collect_sorted(queries.benchmark_overlaps(spark, small_market))
    assert [row["item_ids"] for row in rows] == expected_item_ids
    assert all(
        r["contaminated"] == bool(r["item_ids"]) == bool(r["overlap_words"])
        for r in rows
    )
    assert any(expected_item_ids)
