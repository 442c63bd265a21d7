"""An interpolated modified Kneser-Ney language model (Chen and Goodman, 1998).

Spark counts every n-gram in the training texts, without pruning, and derives each lower order from
the next higher one. Each order is stored as sorted hash arrays in a shared folder. Workers
memory-map the arrays, so scoring needs no shuffle and workers on the same machine share one copy
in the page cache.

Texts are split on whitespace, with A-Z lowercased, and end with an end-of-sequence (EOS) token.
Contexts that extend before the start of a text are padded with beginning-of-sequence (BOS) tokens,
which are never predicted.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.arrays import narrowed, run_sums
from panelcast.llm.hash_arrays import ShardedHashTable, row_hashes
from panelcast.llm.shared_files import ArrayFolder
from panelcast.llm.tallies import Tally, TallyShuffle
from panelcast.llm.tasks import (
    TEXT,
    Batches,
    broadcast,
    batch_by_size,
    map_batches,
    apply_text_udf,
    chunk_texts,
    to_struct_array,
    sanitize_text,
    with_struct_fields,
)
from panelcast.llm.words import Words
from panelcast.sources import filesystem
from panelcast.sources.scratch import temporary_folder

# Discounts for counts of 1, 2 and 3+, used when an order has too few n-grams to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

# Additive smoothing constant for the unigram baseline.
BASE_SMOOTHING = 0.1

# Id 0 is reserved for out-of-vocabulary words. EOS is counted like a word, under a fixed hash.
_BOS_ID = 1
_FIRST_WORD_ID = 2
_EOS_HASH = 0

# Each n-gram stores its own count, then its statistics as a context: the sum of its extensions'
# counts, and the number of extensions with a count of 1, 2 and 3+. Below the highest order, counts
# are continuation counts (the number of distinct preceding tokens).
_N_COUNTS = 5

_SCORE_SCHEMA = (
    "n_tokens long, n_known long, base_score double, score double, perplexity double"
)


@dataclass(frozen=True)
class OrderSummary:
    """An order's total count and its counts of counts, for counts of 1, 2, 3, 4 and 5+."""

    total: int
    spectrum: Sequence[int]

    @property
    def discounts(self) -> Sequence[float]:
        n = self.spectrum
        if not all(n[:4]):
            return FALLBACK_DISCOUNTS
        base_discount = n[0] / (n[0] + 2 * n[1])
        estimates = [k - (k + 1) * base_discount * n[k] / n[k - 1] for k in (1, 2, 3)]
        return estimates if min(estimates) > 0 else FALLBACK_DISCOUNTS


@dataclass(frozen=True)
class KneserNey:
    """A handle to a stored model, holding only its location and per-order summary statistics."""

    folder: str
    version: str
    shard_bits: int
    orders: Sequence[OrderSummary]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        folder: str | None = None,
        *,
        text: str = TEXT,
        order: int = 3,
        shard_tokens: int = 3_000_000,
        hop_bits: int = 9,
    ) -> KneserNey:
        """Fit the model on the full text of every row and save it to ``folder``.

        The default folder is temporary and lasts until the application ends. A null text is treated
        as empty and still has an EOS token. Rows are not deduplicated. A model fit on no rows gives
        every token probability 1. ``shard_tokens`` bounds per-task memory use; neither it nor
        ``hop_bits`` (see ``TallyShuffle``) affects scores.
        """
        if order < 1:
            raise ValueError("The order must be at least 1")
        spark = docs.sparkSession
        version = uuid.uuid4().hex
        folder = folder or temporary_folder(spark).path
        texts = docs.select(sanitize_text(text).alias(TEXT))
        n_words = apply_text_udf(
            lambda chunk: pa.array(Words.of(chunk).per_text), "long", TEXT
        )
        n_tokens = (
            texts.select(n_words.alias("n")).agg(F.expr("sum(n + 1)")).first()[0] or 0
        )
        shard_bits = math.ceil(math.log2(max(1, n_tokens / shard_tokens)))

        partial_model = cls(folder, version, shard_bits, ())
        if n_tokens:
            partial_model._count(
                texts, order, TallyShuffle(shard_bits, hop_bits), shard_tokens
            )
        else:
            _write_vocabulary_shard(partial_model._table(0), 0, None)
            for n in range(1, order + 1):
                _write_ngram_shard(partial_model._table(n), 0, None)
        model = cls(folder, version, shard_bits, partial_model._summaries(spark, order))
        filesystem.write_json(spark, f"{folder}/model.json", asdict(model))
        return model

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> KneserNey:
        """Load the most recently completed model from ``folder``."""
        metadata = filesystem.read_json(spark, f"{folder}/model.json")
        orders = [OrderSummary(**summary) for summary in metadata["orders"]]
        return cls(folder, metadata["version"], metadata["shard_bits"], orders)

    @property
    def n_tokens(self) -> int:
        return self.orders[-1].total

    @property
    def vocabulary_size(self) -> int:
        return sum(self.orders[0].spectrum)

    def score(self, docs: DataFrame, *, text: str = TEXT) -> DataFrame:
        """Add or replace the score columns for each row's full text, treating null as empty.

        ``score`` is the log10 probability and ``perplexity`` is the per-token perplexity.
        ``n_tokens`` is the token count, of which ``n_known`` occur in the training texts.
        ``base_score`` is a baseline: the log10 probability under an add-0.1 unigram model.
        """
        spark = docs.sparkSession
        discounts = [summary.discounts for summary in self.orders] + [
            FALLBACK_DISCOUNTS
        ]
        tables = [self._table(0, spark)] + [
            self._table(n, spark, decode=partial(_weights, *discounts[n - 1 : n + 1]))
            for n in range(1, len(self.orders) + 1)
        ]
        broadcast_tables = broadcast(spark, tables)
        scores = apply_text_udf(
            lambda texts: self._scores(texts, *broadcast_tables.value),
            _SCORE_SCHEMA,
            text,
        )
        return with_struct_fields(docs, scores)

    def _scores(
        self, texts: pa.Array, vocabulary: ShardedHashTable, *tables: ShardedHashTable
    ) -> pa.Array:
        hashes, offsets = _hash_tokens(texts)
        ids, counts = vocabulary.find(row_hashes([hashes])).T
        padded_ids = _pad_with_bos(ids, offsets, len(tables))

        unigrams = self.orders[0]
        empty_context = [
            0,
            unigrams.total,
            *unigrams.spectrum[:2],
            sum(unigrams.spectrum[2:]),
        ]
        _, inverse_total, backoff = _weights(
            *[unigrams.discounts] * 2, np.array([empty_context])
        )[0]
        probability = 1 / (self.vocabulary_size + 1)
        for n, table in enumerate(tables, 1):
            weights = table.find(
                row_hashes([np.roll(padded_ids, lag) for lag in reversed(range(n))])
            )
            probability = weights[:, 0] * inverse_total + backoff * probability
            inverse_total = np.roll(weights[:, 1], 1)
            backoff = np.roll(weights[:, 2], 1)

        n_tokens = np.diff(offsets)
        score = run_sums(np.log10(probability[padded_ids != _BOS_ID]), offsets)
        smoothed_total = self.n_tokens + BASE_SMOOTHING * (self.vocabulary_size + 1)
        return to_struct_array(
            n_tokens=n_tokens,
            n_known=run_sums(counts > 0, offsets),
            base_score=run_sums(
                np.log10((counts + BASE_SMOOTHING) / smoothed_total), offsets
            ),
            score=score,
            perplexity=10 ** (-score / n_tokens),
        )

    def _table(
        self, n: int, spark: SparkSession | None = None, **options
    ) -> ShardedHashTable:
        """Return the table for order ``n``, or the vocabulary (word ids and counts) for 0."""
        folder = ArrayFolder(
            f"{self.folder}/{f'order-{n}' if n else 'words'}-{self.version}"
        )
        folder = folder.mappable(spark) if spark else folder
        return ShardedHashTable(folder, self.shard_bits, **options)

    def _count(
        self, texts: DataFrame, order: int, shuffle: TallyShuffle, batch_tokens: int
    ) -> None:
        def tokenize(batches: Batches) -> Iterator[tuple[np.ndarray, np.ndarray]]:
            return (
                _hash_tokens(chunk)
                for batch in batches
                for chunk in chunk_texts(batch[TEXT])
            )

        def count_words(batches: Batches) -> Iterator[Tally]:
            for chunks in batch_by_size(
                (hashes for hashes, _ in tokenize(batches)), len, batch_tokens
            ):
                yield Tally.of([np.concatenate(chunks)])

        def count_ngrams(batches: Batches) -> Iterator[Tally]:
            padded_chunks = (
                _pad_with_bos(
                    vocabulary.find(row_hashes([hashes]))[:, 0], offsets, order
                )
                for hashes, offsets in tokenize(batches)
            )
            for padded_ids in map(
                np.concatenate, batch_by_size(padded_chunks, len, batch_tokens)
            ):
                is_token = padded_ids != _BOS_ID
                yield Tally.of(
                    [
                        np.roll(padded_ids, lag)[is_token]
                        for lag in reversed(range(order))
                    ]
                )

        blocks = shuffle.send(texts, count_words)
        shuffle.reduce(blocks, partial(_write_vocabulary_shard, self._table(0))).count()
        vocabulary = self._table(0, texts.sparkSession)
        blocks = shuffle.send(texts, count_ngrams)
        for n in range(order, 0, -1):
            blocks = shuffle.reduce(blocks, partial(_write_ngram_shard, self._table(n)))
        blocks.count()

    def _summaries(self, spark: SparkSession, order: int) -> list[OrderSummary]:
        tables = [self._table(n) for n in range(1, order + 1)]

        def read_counts_of_counts(batches: Batches) -> Batches:
            for shard in (
                shard for batch in batches for shard in batch["id"].to_pylist()
            ):
                for index, table in enumerate(tables):
                    rows, n_ngrams = table.distinct_rows(shard)
                    columns = (
                        np.full(len(n_ngrams), index),
                        rows[:, 0].astype(np.int64),
                        n_ngrams,
                    )
                    yield pa.record_batch(list(columns), ["index", "c", "uses"])

        shards = spark.range(2**self.shard_bits)
        counts = map_batches(
            shards, read_counts_of_counts, "index long, c long, uses long"
        )
        histogram = counts.filter("c > 0").groupBy("index", F.least("c", F.lit(5)))
        histogram = histogram.agg(F.sum("uses"), F.expr("sum(c * uses)"))
        totals = [0] * order
        counts_of_counts = [[0] * 5 for _ in tables]
        for index, count, n_ngrams, total in histogram.collect():
            totals[index] += total
            counts_of_counts[index][count - 1] = n_ngrams
        return list(map(OrderSummary, totals, counts_of_counts))


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return all token hashes and the offsets that delimit each text."""
    words = Words.of(texts).lower_cased()
    hashes = np.insert(words.hashes(), words.offsets[1:], _EOS_HASH)
    return hashes, words.offsets + np.arange(len(words.offsets))


def _pad_with_bos(ids: np.ndarray, offsets: np.ndarray, order: int) -> np.ndarray:
    return np.insert(ids, np.repeat(offsets[:-1], order - 1), _BOS_ID)


def _write_vocabulary_shard(
    table: ShardedHashTable, shard: int, words: Tally | None
) -> None:
    """Assign word ids and write a vocabulary shard.

    Ids are interleaved across shards, frequent words first, because small ids compress well.
    """
    words = words or Tally.of([np.zeros(0, np.uint64)])
    ranks = np.empty(len(words.hashes), np.int64)
    ranks[np.argsort(words.counts[0], kind="stable")[::-1]] = np.arange(len(ranks))
    ids = _FIRST_WORD_ID + (ranks << table.shard_bits) + shard
    table.write_shard(shard, words.hashes, [narrowed(ids), words.counts[0]])


def _write_ngram_shard(
    table: ShardedHashTable, shard: int, ngrams: Tally | None
) -> Tally | None:
    """Write an n-gram shard and return its suffix and context counts for the next lower order."""
    ngrams = ngrams or Tally.of([np.zeros(0, np.uint64)])
    table.write_shard(shard, ngrams.hashes, ngrams.counts)
    if len(ngrams.ids) == 1:
        return None
    is_observed = ngrams.counts[0] > 0
    ids = [column[is_observed] for column in ngrams.ids]
    count = ngrams.counts[0][is_observed]
    zeros = np.zeros(len(count), bool)
    suffix_columns = [*ids[1:], ~zeros, zeros, zeros, zeros, zeros]
    context_columns = [*ids[:-1], zeros, count, count == 1, count == 2, count > 2]
    columns = [*map(np.concatenate, zip(suffix_columns, context_columns, strict=True))]
    return Tally.of(columns[:-_N_COUNTS], columns[-_N_COUNTS:])


def _weights(
    own: Sequence[float], above: Sequence[float], counts: np.ndarray
) -> np.ndarray:
    """Convert rows of counts to rows of interpolation weights.

    ``own`` and ``above`` are the discounts for this order and the next higher one. Each output row
    holds the n-gram's discounted count, then its weights as a context: the reciprocal of its
    extensions' total count, and the backoff weight for the next lower order.
    """
    counts = np.pad(counts.astype(np.int64), [(0, 0), (0, _N_COUNTS - counts.shape[1])])
    count = counts[:, 0]
    total = counts[:, 1]
    counts_of_counts = counts[:, 2:]
    inverse_total = (total > 0) / np.maximum(total, 1)
    backoff = np.where(total > 0, counts_of_counts @ above * inverse_total, 1)
    return np.column_stack(
        [count - np.array([0, *own])[np.minimum(count, 3)], inverse_total, backoff]
    )
