"""URL filtering with curated allow/block rules and association rules mined from labels.

Curated rules match on host and path. URLs without a curated match are classified by combinations
of URL tokens that FP-growth has associated with a verdict. Classification requires no shuffle.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain, combinations, product
from typing import NamedTuple

import pyarrow as pa
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.expressions import to_agg_columns, as_column, record
from panelcast.llm.tasks import (
    Batches,
    broadcast,
    batch_by_size,
    map_batches,
    sanitize_text,
    with_struct_fields,
)
from panelcast.sources.scratch import materialize, short_lived_tables

ALLOW = "allow"
BLOCK = "block"

_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_TOKEN_PATTERN = r"[\p{L}\p{N}]+"

# A frequent basket of n tokens yields 2^n frequent itemsets, so longer URLs use multiple baskets.
_BASKET_TOKENS = 12

_ITEM_BATCH_SIZE = 1 << 16


def url_parts(url: str) -> dict[str, Column]:
    """Extract host (ASCII-lowercased), path and query; all empty if the URL is null or lacks ``://``."""
    host, path, query = (
        F.regexp_extract(sanitize_text(url), _URL_PARTS_PATTERN, group)
        for group in (1, 2, 3)
    )
    return {
        "host": F.translate(host, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower()),
        "path": path,
        "query": query,
    }


def url_tokens(url: str) -> Column:
    """Extract distinct alphanumeric tokens, each prefixed with its URL part, e.g. ``host:shop``."""

    def tokenize_part(name: str, part: Column) -> Column:
        tokens = F.regexp_extract_all(F.lower(part), F.lit(_TOKEN_PATTERN), 0)
        return F.transform(tokens, lambda token: F.concat(F.lit(f"{name}:"), token))

    return F.array_distinct(
        F.concat(*[tokenize_part(*part) for part in url_parts(url).items()])
    )


def apply_curated_rules(
    pages: DataFrame, rules: Mapping[str, str], url: str = "url"
) -> DataFrame:
    """Add ``host``, ``path``, and the longest matching ``rule`` and its ``verdict`` (null if none).

    ``rules`` maps a host and path, such as ``example.org/es/``, to allow or block. A rule matches
    by path prefix on its host and all subdomains. Ties between rules of equal length go to the one
    with the longer host.
    """
    rules_by_host = defaultdict(list)
    for rule, verdict in rules.items():
        if verdict not in (ALLOW, BLOCK):
            raise ValueError(f"The verdict of {rule} must be {ALLOW} or {BLOCK}")
        host, slash, path = rule.partition("/")
        rules_by_host[host.lower()].append((slash + path, rule, verdict))
    max_depth = max((host.count(".") + 1 for host in rules_by_host), default=0)
    broadcast_rules = broadcast(pages.sparkSession, dict(rules_by_host))

    def find_longest_match(host: str, path: str) -> tuple[str | None, str | None]:
        labels = host.rsplit(".", max_depth)
        candidates = (
            broadcast_rules.value.get(".".join(labels[i:]), ())
            for i in range(len(labels))
        )
        matches = (
            entry[1:]
            for entries in candidates
            for entry in entries
            if path.startswith(entry[0])
        )
        return max(matches, key=lambda match: len(match[0]), default=(None, None))

    @F.arrow_udf("rule string, verdict string")
    def match_curated_rules(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        matches = list(map(find_longest_match, hosts.to_pylist(), paths.to_pylist()))
        return pa.array(
            matches, pa.struct({"rule": pa.string(), "verdict": pa.string()})
        )

    parts = url_parts(url)
    parsed_df = pages.withColumns({"host": parts["host"], "path": parts["path"]})
    return with_struct_fields(
        parsed_df, match_curated_rules.asNondeterministic()("host", "path")
    )


class TokenRule(NamedTuple):
    """An association rule; ``support`` counts labelled URLs with all its tokens and its verdict."""

    tokens: tuple[str, ...]
    verdict: str
    support: int
    confidence: float


class _InvertedIndex:
    """Finds the token sets that a URL contains. Each set is indexed by its least frequent token."""

    def __init__(self, token_sets: Sequence[Sequence[str]]):
        token_counts = Counter(token for tokens in token_sets for token in tokens)
        self._postings: dict[str, list[tuple[int, frozenset[str]]]] = {}
        for set_id, tokens in enumerate(token_sets):
            posting = set_id, frozenset(tokens)
            self._postings.setdefault(min(tokens, key=token_counts.get), []).append(
                posting
            )

    def contained_in(self, tokens: Iterable[str]) -> list[int]:
        input_tokens = set(tokens)
        candidates = (
            posting
            for token in input_tokens
            for posting in self._postings.get(token, ())
        )
        return [
            set_id
            for set_id, required_tokens in candidates
            if required_tokens <= input_tokens
        ]


@dataclass(frozen=True)
class AssociationRules:
    """Token rules ranked by highest confidence, then highest support, then fewest tokens."""

    rules: Sequence[TokenRule]

    @classmethod
    def mine(
        cls,
        labelled_df: DataFrame,
        *,
        url: str = "url",
        verdict: str = "verdict",
        min_support: float = 0.01,
        min_urls: int = 5,
        min_confidence: float = 0.95,
        max_tokens: int = 3,
    ) -> AssociationRules:
        """Learn rules from all URLs labelled allow or block; other rows are ignored.

        A rule needs the share ``min_support`` of the labelled rows, and at least ``min_urls``,
        which bounds the number of rules whatever the number of rows. Repeated rows count again.
        A rule is left out if some of its tokens alone are as confident. Without labels there are
        no rules. Every combination of up to ``max_tokens`` tokens is considered, however far apart
        they stand in a URL.
        """
        if max_tokens < 1:
            raise ValueError("A rule has at least one token")
        examples = labelled_df.select(url_tokens(url), as_column(verdict)).toDF(
            "tokens", "verdict"
        )
        with short_lived_tables():
            examples = materialize(examples.filter(F.col("verdict").isin(ALLOW, BLOCK)))
            min_count = max(min_urls, math.ceil(min_support * examples.count()), 1)
            token_groups = _frequent_tokens(examples, min_count)
            baskets = materialize(
                _build_baskets(examples, frozenset(token_groups), max_tokens)
            )
            candidates = _build_token_rules(
                examples, _frequent_token_sets(baskets, min_count, max_tokens)
            )
        strong_rules = [
            r
            for r in candidates
            if r.support >= min_count and r.confidence >= min_confidence
        ]
        expanded_rules = [
            rule._replace(tokens=tuple(sorted(tokens)))
            for rule in _prune_redundant_rules(strong_rules)
            for tokens in product(*map(token_groups.get, rule.tokens))
        ]
        return cls(
            sorted(
                expanded_rules,
                key=lambda r: (-r.confidence, -r.support, len(r.tokens), r),
            )
        )

    def strongest(self, spark: SparkSession, url: str) -> Column:
        """Return a URL's top-ranked match as a struct of ``tokens``, ``verdict`` and ``confidence``."""
        index = _InvertedIndex([rule.tokens for rule in self.rules])
        rule_records = [
            (" ".join(rule.tokens), rule.verdict, rule.confidence)
            for rule in self.rules
        ]
        struct_type = pa.struct(
            {"tokens": pa.utf8(), "verdict": pa.utf8(), "confidence": pa.float64()}
        )
        broadcast_rules = broadcast(spark, (index, pa.array(rule_records, struct_type)))

        @F.arrow_udf("tokens string, verdict string, confidence double")
        def find_first_match(token_lists: pa.Array) -> pa.Array:
            index, rule_records = broadcast_rules.value
            matches = map(index.contained_in, token_lists.to_pylist())
            return rule_records.take(
                pa.array([min(m, default=None) for m in matches], pa.int64())
            )

        return find_first_match(url_tokens(url))


def classify_urls(
    pages: DataFrame,
    curated_rules: Mapping[str, str],
    mined_rules: AssociationRules,
    *,
    url: str = "url",
    default: str = ALLOW,
) -> DataFrame:
    """Assign each row a ``verdict`` from curated rules, falling back to mined rules, then ``default``.

    Also adds ``host``, ``path``, the curated ``rule``, and the top-ranked matching ``mined_rule``
    with its ``confidence``, overwriting columns with these names. Null, empty or malformed URLs
    match nothing. All rows are preserved, including duplicates, and URLs are not truncated.
    """
    match = mined_rules.strongest(pages.sparkSession, url)
    matched_df = apply_curated_rules(pages, curated_rules, url).withColumn(
        "mined_rule", match
    )
    output_columns = {
        "verdict": F.coalesce("verdict", "mined_rule.verdict", F.lit(default)),
        "mined_rule": F.col("mined_rule.tokens"),
        "confidence": F.col("mined_rule.confidence"),
    }
    return with_struct_fields(matched_df, record(output_columns))


def _frequent_tokens(examples: DataFrame, min_count: int) -> dict[str, list[str]]:
    """Find tokens that co-occur with one verdict in at least ``min_count`` rows.

    Tokens that occur in exactly the same URLs are redundant within a rule, so they are grouped
    under the first, which is mined as the group's representative.
    """
    hashed_df = examples.withColumn("url", F.xxhash64("tokens").cast("decimal(19, 0)"))
    exploded_df = hashed_df.select("verdict", "url", F.explode("tokens").alias("token"))
    support = f"greatest(count_if(verdict = '{ALLOW}'), count_if(verdict = '{BLOCK}'))"
    support_df = exploded_df.groupBy("token").agg(
        *to_agg_columns(urls="sum(url)", support=support)
    )
    groups = defaultdict(list)
    for token, fingerprint, _ in sorted(
        support_df.filter(F.col("support") >= min_count).collect()
    ):
        groups[fingerprint].append(token)
    return {group[0]: group for group in groups.values()}


def _build_baskets(
    examples: DataFrame, frequent_tokens: frozenset[str], max_tokens: int
) -> DataFrame:
    """Build bounded-size ``items`` baskets of each URL's frequent tokens and its verdict.

    Any ``max_tokens`` frequent tokens of a URL appear together in at least one basket.
    """
    broadcast_tokens = broadcast(examples.sparkSession, frequent_tokens)
    chunk_size = max(1, _BASKET_TOKENS // max_tokens)

    def generate_url_baskets(row: dict) -> Iterator[list[str]]:
        tokens = sorted(broadcast_tokens.value.intersection(row["tokens"]))
        chunks = [
            tokens[start : start + chunk_size]
            for start in range(0, len(tokens), chunk_size)
        ]
        for selected_chunks in combinations(chunks, min(max_tokens, len(chunks))):
            yield [*chain(*selected_chunks), row["verdict"]]

    def generate_basket_batches(batches: Batches) -> Batches:
        baskets = (
            items
            for batch in batches
            for row in batch.to_pylist()
            for items in generate_url_baskets(row)
        )
        return (
            pa.record_batch({"items": chunk})
            for chunk in batch_by_size(baskets, len, _ITEM_BATCH_SIZE)
        )

    return map_batches(examples, generate_basket_batches, "items array<string>")


def _frequent_token_sets(
    baskets: DataFrame, min_count: int, max_tokens: int
) -> list[tuple[str, ...]]:
    """Use FP-growth to find token sets that occur with one verdict in at least ``min_count`` baskets.

    The baskets of a long URL overlap, so support may be overestimated but never underestimated.
    """
    n_baskets = baskets.count()
    if n_baskets < min_count:
        return []
    itemsets = (
        FPGrowth(minSupport=(min_count - 0.5) / n_baskets).fit(baskets).freqItemsets
    )
    tokens = F.sort_array(F.array_except("items", F.lit([ALLOW, BLOCK])))
    is_rule = (F.size(tokens) < F.size("items")) & F.size(tokens).between(1, max_tokens)
    return sorted(
        {tuple(row[0]) for row in itemsets.filter(is_rule).select(tokens).collect()}
    )


def _build_token_rules(
    examples: DataFrame, token_sets: list[tuple[str, ...]]
) -> list[TokenRule]:
    broadcast_index = broadcast(examples.sparkSession, _InvertedIndex(token_sets))

    def count_matches(batches: Batches) -> Batches:
        counts = Counter()
        for batch in batches:
            for row in batch.to_pylist():
                counts.update(
                    (set_id, row["verdict"])
                    for set_id in broadcast_index.value.contained_in(row["tokens"])
                )
        rows = [
            {"number": set_id, "verdict": v, "urls": n_urls}
            for (set_id, v), n_urls in counts.items()
        ]
        if rows:
            yield pa.RecordBatch.from_pylist(rows)

    partial_counts_df = map_batches(
        examples, count_matches, "number long, verdict string, urls long"
    )
    counts = partial_counts_df.groupBy("number", "verdict").sum("urls").collect()
    totals = Counter()
    for set_id, _, n_urls in counts:
        totals[set_id] += n_urls
    return [
        TokenRule(token_sets[set_id], v, n_urls, n_urls / totals[set_id])
        for set_id, v, n_urls in counts
    ]


def _prune_redundant_rules(rules: list[TokenRule]) -> list[TokenRule]:
    confidence = {(rule.tokens, rule.verdict): rule.confidence for rule in rules}

    def improves_confidence(rule: TokenRule) -> bool:
        subsets = (
            subset
            for n in range(1, len(rule.tokens))
            for subset in combinations(rule.tokens, n)
        )
        return all(
            confidence.get((subset, rule.verdict), 0) < rule.confidence
            for subset in subsets
        )

    return list(filter(improves_confidence, rules))
