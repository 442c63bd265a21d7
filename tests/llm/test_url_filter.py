"""Test URL filtering with curated rules and mined association rules. All URLs are synthetic."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest

from panelcast.llm import queries
from panelcast.llm.url_filter import (
    ALLOW,
    BLOCK,
    AssociationRules,
    TokenRule,
    classify_urls,
)
from tests.helpers import create_df, physical_plan, read_stored_table
from tests.llm.corpus import collect_sorted, with_clashing_columns

PAGE_SCHEMA = "page_id long, url string"
LABELLED_URL_SCHEMA = "url string, verdict string"


def test_longest_matching_curated_rule_takes_precedence(spark):
    cases = {
        "http://A.Example.ORG/es/x?q#f": (
            "a.example.org",
            "/es/x",
            "example.org/es/",
            BLOCK,
        ),
        "http://example.org/en/12": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            BLOCK,
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", ALLOW),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", ALLOW),
        "x://org/": ("org", "/", "org/", ALLOW),
        "http://example.org?/es/": ("example.org", "", None, "neither"),
        "http://a.com:80/de/": ("a.com:80", "/de/", None, "neither"),
        "a?b://É.com/de/\n://c.org/": ("É.com", "/de/\n://c.org/", "com/de/", BLOCK),
        "://"
        + "a." * 50_000
        + "com/fr/": ("a." * 50_000 + "com", "/fr/", "com/fr/", ALLOW),
        "example.org/es/": ("", "", None, "neither"),
        "": ("", "", None, "neither"),
        None: ("", "", None, "neither"),
    }
    pages = create_df(spark, PAGE_SCHEMA, list(enumerate(cases)))
    classified_df = classify_urls(
        pages, queries.CURATED_URL_RULES, AssociationRules([]), default="neither"
    )
    actual = [
        (r["host"], r["path"], r["rule"], r["verdict"])
        for r in collect_sorted(classified_df, "page_id")
    ]
    assert actual == list(cases.values())
    assert "Exchange" not in physical_plan(classified_df)


def test_mined_rules_match_brute_force(spark):
    rng = random.Random(1)
    labelled = []
    counts = Counter()
    for _ in range(400):
        words = sorted(
            rng.sample(["free", "pills", "news", "shop", "win", "blog", "en"], 3)
        )
        is_spam = (
            {"free", "pills"} <= set(words) or "win" in words and rng.random() < 0.9
        )
        verdict = BLOCK if is_spam else ALLOW
        labelled.append((f"http:///{'-'.join(words)}", verdict))
        tokens = [f"path:{word}" for word in words]
        counts.update(
            (itemset, verdict) for n in (1, 2, 3) for itemset in combinations(tokens, n)
        )
    strong_rules = {
        (tokens, verdict): confidence
        for (tokens, verdict), support in counts.items()
        if support >= 10
        and (confidence := support / (counts[tokens, ALLOW] + counts[tokens, BLOCK]))
        >= 0.8
    }
    expected = {
        TokenRule(tokens, verdict, counts[tokens, verdict], confidence)
        for (tokens, verdict), confidence in strong_rules.items()
        if all(
            c < confidence
            for (t, v), c in strong_rules.items()
            if v == verdict and {*t} < {*tokens}
        )
    }
    examples = create_df(
        spark,
        LABELLED_URL_SCHEMA,
        [*labelled, ("http:///win", None), ("http:///win", "?")],
    )
    mined = AssociationRules.mine(examples, min_support=0.025, min_confidence=0.8)
    assert set(mined.rules) == expected

    long_url = "http://new.net/" + "/".join(map(str, range(5000))) + "/PILLS/free"
    rows = [
        (0, long_url),
        (1, "http://new.net/free"),
        (2, "http://ok.net/free/pills"),
        (3, None),
    ]
    pages = with_clashing_columns(
        create_df(spark, PAGE_SCHEMA, rows + rows), "HOST", "verdict", "mined_rule"
    )
    classified_rows = collect_sorted(
        classify_urls(pages, {"ok.net/": ALLOW}, mined), "page_id"
    )
    assert [row["verdict"] for row in classified_rows] == [BLOCK] * 2 + [ALLOW] * 6
    assert (classified_rows[0]["mined_rule"], classified_rows[0]["a.b"]) == (
        "path:free path:pills",
        "extra",
    )


def test_frequent_long_url_is_mined_without_truncation(spark):
    frequent_url = "http://hot.net/" + "/".join(f"t{n}" for n in range(40))
    rows = (
        [(frequent_url, BLOCK)] * 10
        + [("http://calm.net/", ALLOW)] * 19
        + [(None, ALLOW)]
    )
    rules = AssociationRules.mine(create_df(spark, LABELLED_URL_SCHEMA, rows)).rules
    assert TokenRule(("path:t39",), BLOCK, 10, 1.0) in rules
    assert all(len(rule.tokens) == 1 for rule in rules)


def test_handles_empty_input_and_rejects_invalid_verdict(spark):
    mined = AssociationRules.mine(create_df(spark, LABELLED_URL_SCHEMA, []))
    assert not mined.rules
    assert classify_urls(create_df(spark, PAGE_SCHEMA, []), {}, mined).collect() == []
    with pytest.raises(ValueError, match="allow or block"):
        classify_urls(create_df(spark, PAGE_SCHEMA, []), {"net/": "maybe"}, mined)


def test_url_verdicts_generalizes_curated_rules_to_other_hosts(spark, small_market):
    classified_rows = collect_sorted(
        queries.url_verdicts(spark, small_market), "page_id"
    )
    pages = read_stored_table(small_market, "pages").sort_by("page_id").to_pylist()
    for row, page in zip(classified_rows, pages, strict=True):
        assert row["host"] + row["path"] == re.search("://([^?#]*)", page["url"])[1]
        assert row["verdict"] == queries.CURATED_URL_RULES.get(
            row["rule"], row["verdict"]
        )
    assert {row["verdict"] for row in classified_rows if not row["rule"]} == {
        ALLOW,
        BLOCK,
    }


def test_mines_rules_from_distant_tokens_in_long_urls(spark):
    rng = random.Random(7)
    rows = []
    for n in range(400):
        host_token = "ab"[n % 2]
        query_token = "yz"[n // 2 % 2]
        path = "/".join(f"m{k}" for k in range(20) if rng.random() < 0.9)
        verdict = BLOCK if host_token + query_token in ("ay", "bz") else ALLOW
        rows.append((f"https://{host_token}.example/{path}?{query_token}", verdict))
    mined = AssociationRules.mine(
        create_df(spark, LABELLED_URL_SCHEMA, rows), min_support=0.1
    )
    assert set(mined.rules) == {
        (("host:a", "query:y"), BLOCK, 100, 1.0),
        (("host:b", "query:z"), BLOCK, 100, 1.0),
        (("host:a", "query:z"), ALLOW, 100, 1.0),
        (("host:b", "query:y"), ALLOW, 100, 1.0),
    }


def test_long_path_with_both_verdicts_yields_one_rule_per_token(spark):
    path = "/".join(f"p{n}" for n in range(3000))
    rows = [
        (f"https://a/{path}", BLOCK),
        (f"https://b/{path}", ALLOW),
        ("https://a/", ALLOW),
    ]
    mined = AssociationRules.mine(create_df(spark, LABELLED_URL_SCHEMA, rows * 5))
    block_rules = {(("host:a", f"path:p{n}"), BLOCK, 5, 1.0) for n in range(3000)}
    assert set(mined.rules) == block_rules | {(("host:b",), ALLOW, 5, 1.0)}
