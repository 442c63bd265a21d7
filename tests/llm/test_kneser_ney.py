"""Test the Kneser-Ney language model against a recursive, dictionary-based reference."""

import zlib
from collections import Counter, defaultdict
from math import log10

import numpy as np
import pyarrow as pa
import pytest

from panelcast.llm import queries
from panelcast.llm.hash_arrays import ShardedHashTable, group_by_prefix
from panelcast.llm.kneser_ney import KneserNey
from panelcast.llm.shared_files import ArrayFolder
from panelcast.llm.tasks import apply_text_udf
from tests.helpers import physical_plan, read_stored_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents,
    reference_tokenize,
    generate_text,
    collect_sorted,
    with_clashing_columns,
)


class ReferenceKneserNey:
    def __init__(self, texts, order):
        self.order = order
        self.raw = Counter(ngram[-1] for text in texts for ngram in self.ngrams(text))
        self.after, self.discounts = defaultdict(dict), {}
        counts = Counter(ngram for text in texts for ngram in self.ngrams(text))
        for n in range(order, 0, -1):
            self.discounts[n] = self.estimate(Counter(counts.values()))
            for ngram, count in counts.items():
                self.after[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)
        self.sums = {
            context: (
                sum(word_counts.values()),
                sum(self.cut(context, c) for c in word_counts.values()),
            )
            for context, word_counts in self.after.items()
        }

    @staticmethod
    def estimate(n):
        if all(n[k] for k in (1, 2, 3, 4)):
            discounts = [
                k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                for k in (1, 2, 3)
            ]
            if min(discounts) > 0:
                return [0, *discounts]
        return [0, 0.5, 1, 1.5]

    def cut(self, context, count):
        return self.discounts[len(context) + 1][min(count, 3)]

    def ngrams(self, text):
        tokens = ["BEGIN"] * (self.order - 1) + reference_tokenize(text) + ["END"]
        return list(zip(*[tokens[n:] for n in range(self.order)], strict=False))

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.raw) + 1)
        context = ngram[:-1]
        lower_order_prob = self.probability(ngram[1:])
        if context not in self.sums:
            return lower_order_prob
        count, (total, discount_mass) = (
            self.after[context].get(ngram[-1], 0),
            self.sums[context],
        )
        return (
            count - self.cut(context, count) + discount_mass * lower_order_prob
        ) / total

    def assert_scores(self, rows, texts):
        smoothed_total = self.raw.total() + 0.1 * (len(self.raw) + 1)
        for row, text in zip(rows, texts, strict=True):
            counts = [self.raw[ngram[-1]] for ngram in self.ngrams(text)]
            score = sum(log10(self.probability(ngram)) for ngram in self.ngrams(text))
            unigram_score = sum(
                log10((count + 0.1) / smoothed_total) for count in counts
            )
            assert (row["n_tokens"], row["n_known"]) == (
                len(counts),
                sum(map(bool, counts)),
            )
            metrics = [row["base_score"], row["score"], row["perplexity"]]
            assert metrics == pytest.approx(
                [unigram_score, score, 10 ** (-score / len(counts))], rel=1e-9
            )


TRAINING_TEXTS = [
    *EDGE_CASE_TEXTS,
    *[generate_text(n, 5 * n) for n in range(40)],
    *["the same again"] * 30,
]


def test_reference_probabilities_sum_to_one():
    model = ReferenceKneserNey(TRAINING_TEXTS, 3)
    for context in [("BEGIN", "BEGIN"), ("w1", "w2"), ("new", "w1"), ("new", "new")]:
        total = sum(
            model.probability((*context, word)) for word in [*model.raw, "unknown"]
        )
        assert total == pytest.approx(1)


@pytest.mark.parametrize(
    ("order", "layout"), [(1, {}), (3, {"shard_tokens": 600, "hop_bits": 1}), (5, {})]
)
def test_scores_match_reference_across_orders_and_layouts(spark, order, layout):
    model = KneserNey.fit(
        create_documents(spark, TRAINING_TEXTS).repartition(3), order=order, **layout
    )
    texts = [*TRAINING_TEXTS, generate_text(99, 300, 900), "wholly new words"]
    scored_df = model.score(
        with_clashing_columns(create_documents(spark, texts), "score", "N_TOKENS")
    )
    ReferenceKneserNey(TRAINING_TEXTS, order).assert_scores(
        collect_sorted(scored_df), texts
    )
    assert "Exchange" not in physical_plan(scored_df)


def test_saved_model_with_empty_shards_scores_long_text(spark, tmp_path):
    training_texts = ["w1 " * 40]
    texts = [generate_text(1, 600_000)]
    KneserNey.fit(
        create_documents(spark, training_texts), str(tmp_path), order=2, shard_tokens=6
    )
    scored_df = KneserNey.load(spark, str(tmp_path)).score(
        create_documents(spark, texts)
    )
    ReferenceKneserNey(training_texts, 2).assert_scores(
        collect_sorted(scored_df), texts
    )


def test_model_fitted_on_empty_corpus_has_no_known_tokens(spark):
    model = KneserNey.fit(create_documents(spark, []))
    [row] = model.score(create_documents(spark, ["two words"])).collect()
    assert (row.n_tokens, row.n_known, row.base_score, row.score) == (3, 0, 0, 0)
    assert model.score(create_documents(spark, [])).collect() == []


def test_hash_table_is_memory_mapped_and_finds_only_stored_keys(tmp_path):
    stored_keys, missing_keys = np.sort(
        np.random.default_rng(0).integers(0, 2**64, (2, 50_000), np.uint64)
    )
    counts = stored_keys % 700 + 1
    table = ShardedHashTable(ArrayFolder(str(tmp_path)), shard_bits=2)
    for shard, shard_rows in group_by_prefix(stored_keys, 2):
        table.write_shard(shard, stored_keys[shard_rows], [counts[shard_rows]])
    allocated_before = pa.total_allocated_bytes()
    assert (table.find(stored_keys[::-1])[:, 0] == counts[::-1]).all()
    assert not table.find(missing_keys).any()
    assert pa.total_allocated_bytes() <= allocated_before
    assert sum(file.stat().st_size for file in tmp_path.iterdir()) < 7 * len(
        stored_keys
    )


def test_workers_can_read_arrays_distributed_by_spark(spark, tmp_path):
    ArrayFolder(str(tmp_path)).write("numbers", values=np.array([7]))
    distributed_folder = ArrayFolder(str(tmp_path)).distributed(spark)
    value_col = apply_text_udf(
        lambda _: pa.array(distributed_folder.read("numbers")["values"]), "long", "text"
    )
    assert create_documents(spark, ["x"]).select(value_col).first()[0] == 7


def test_language_model_scores_uses_training_split_and_beats_baseline(
    spark, small_market
):
    docs = read_stored_table(small_market, "documents").sort_by("doc_id").to_pylist()
    training_texts = [
        doc["text"] for doc in docs if zlib.crc32(b"%d" % doc["doc_id"]) % 10
    ]
    rows = collect_sorted(queries.language_model_scores(spark, small_market))
    reference = ReferenceKneserNey(training_texts, 3)
    reference.assert_scores(rows, [doc["text"] for doc in docs])
    assert {row["train_tokens"] for row in rows} == {reference.raw.total()}
    held_out = [row for row in rows if row["held_out"]]
    assert len(held_out) == len(docs) - len(training_texts)
    assert sum(row["score"] for row in held_out) > sum(
        row["base_score"] for row in held_out
    )
