"""Exact top-k BM25 search over a sharded inverted index.

Each task indexes its input documents into size-bounded segment files, so postings are never
shuffled and frequent terms cause no skew. Only document frequencies are aggregated across the
corpus. Shards are searched with these global statistics, so their scores are comparable and
merging the per-shard top k gives the global top k.

Queries are also stored in size-bounded blocks. Each task searches one shard for one query block,
and neither the queries nor the index is broadcast.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.expressions import to_agg_columns, as_column
from panelcast.llm.arrays import sizes_to_offsets
from panelcast.llm.block_max_wand import Segment, TopK
from panelcast.llm.shared_files import ArrayFolder
from panelcast.llm.tasks import (
    DOC_ID,
    TEXT,
    Batches,
    batch_by_size,
    map_batches,
    apply_text_udf,
    chunk_texts,
    chunk_slices,
    sanitize_text,
)
from panelcast.llm.words import Words, normalized_word_lists
from panelcast.operators.lookup import LookupTable
from panelcast.operators.ranking import top_n_per_group
from panelcast.sources.scratch import materialize, temporary_folder

QUERY_ID = "query_id"


@dataclass(frozen=True)
class Bm25Index:
    """A BM25 index: segment files, a DataFrame of their names, and corpus-wide statistics."""

    folder: ArrayFolder
    segments: DataFrame
    frequencies: LookupTable
    n_docs: int
    k1: float

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        *,
        doc_id: str = DOC_ID,
        text: str = TEXT,
        k1: float = 1.2,
        b: float = 0.75,
        segment_words: int = 4_000_000,
    ) -> Bm25Index:
        """Index every row that has an integer id. The index lasts until the application ends.

        Texts are tokenized with ``Words.normalized`` and terms are identified by 64-bit hashes.
        A null text is treated as empty: it counts toward the statistics but matches nothing.
        Rows with duplicate ids are indexed as separate documents.
        """
        if k1 < 0 or not 0 <= b <= 1:
            raise ValueError("k1 cannot be negative, and b lies between 0 and 1")
        valid_docs = _select_docs_with_id(docs, doc_id, text)
        doc_length = apply_text_udf(
            lambda chunk: pa.array(Words.normalized(chunk).per_text), "long", TEXT
        )
        n_docs, n_words = (
            valid_docs.select(doc_length.alias("n"))
            .agg(F.count("n"), F.sum("n"))
            .first()
        )
        mean_length = n_words / n_docs if n_words else 1.0
        folder = ArrayFolder(temporary_folder(docs.sparkSession).path)

        def write_segments(batches: Batches) -> Batches:
            for chunks in batch_by_size(
                _hash_documents(batches), lambda c: len(c[0]) + len(c[2]), segment_words
            ):
                ids, lengths, word_hashes = map(
                    np.concatenate, zip(*chunks, strict=True)
                )
                if len(word_hashes):
                    norms = k1 * (1 - b + b * lengths / mean_length)
                    yield _write_arrays(
                        folder, **vars(Segment.build(ids, lengths, norms, word_hashes))
                    )

        def read_doc_frequencies(batches: Batches) -> Batches:
            for name in (
                name for batch in batches for name in batch["file"].to_pylist()
            ):
                segment = Segment(**folder.read(name))
                columns = [segment.terms.view(np.int64), segment.document_frequencies()]
                yield pa.record_batch(columns, ["term", "df"])

        segments = materialize(map_batches(valid_docs, write_segments, "file string"))
        segment_frequencies = map_batches(
            segments, read_doc_frequencies, "term long, df int"
        )
        frequencies = segment_frequencies.groupBy("term").agg(F.sum("df").alias("df"))
        return cls(
            folder, segments, LookupTable.store(frequencies, ["term"]), n_docs, k1
        )

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        *,
        query_id: str = QUERY_ID,
        text: str = TEXT,
        shard_segments: int = 32,
        block_terms: int = 32_768,
    ) -> DataFrame:
        """Return the top ``k`` documents per query: ``query_id``, ``doc_id``, ``score``, ``rank``.

        The score sums ``idf * tf * (k1 + 1) / (tf + k1 * (1 - b + b * length / mean length))`` over
        the distinct query terms, with ``idf = ln(1 + (N - df + 0.5) / (df + 0.5))``. Ties are
        broken by ascending document id. Only documents that share a term with the query match, so
        null or blank queries return no rows. Queries without an id are dropped, and rows with the
        same id are combined into one query.
        """
        blocks = self._stored_queries(
            _select_docs_with_id(queries, query_id, text), block_terms
        )
        n_shards = max(1, math.ceil(self.segments.count() / shard_segments))
        shards = self.segments.groupBy(
            F.pmod(F.xxhash64("file"), F.lit(n_shards)).alias("shard")
        )
        shards = shards.agg(F.collect_list("file").alias("segments"))
        shards = shards.withColumn(
            "blocks", blocks.agg(F.collect_list("file")).scalar()
        )
        tasks = shards.selectExpr("*", "posexplode(sort_array(blocks)) AS (n, block)")
        tasks = tasks.selectExpr(
            "segments", "block", f"int(n * {n_shards} + shard) AS task"
        )
        tasks = tasks.repartitionById(max(1, n_shards * blocks.count()), "task")
        search = partial(_search_shards, self.folder, k)
        shard_hits = map_batches(
            tasks, search, f"{QUERY_ID} long, {DOC_ID} long, score double"
        )
        return top_n_per_group(
            shard_hits, [QUERY_ID], [F.desc("score"), DOC_ID], k, "rank"
        )

    def _stored_queries(self, queries: DataFrame, block_terms: int) -> DataFrame:
        """Write the weighted query terms to block files and return the file names."""
        folder = self.folder

        def write_blocks(batches: Batches) -> Batches:
            for batch in batches:
                sizes = batch["terms"].value_lengths().to_numpy()
                for row_slice in chunk_slices(sizes, block_terms, block_terms):
                    entries = batch["terms"][row_slice].flatten()
                    terms, weights = (field.to_numpy() for field in entries.flatten())
                    ids = batch["id"][row_slice].to_numpy()
                    offsets = sizes_to_offsets(sizes[row_slice])
                    yield _write_arrays(
                        folder, ids=ids, offsets=offsets, terms=terms, weights=weights
                    )

        terms = queries.withColumn(
            "terms", apply_text_udf(normalized_word_lists, "array<long>", TEXT)
        )
        terms = materialize(
            terms.selectExpr("id", "explode(array_distinct(terms)) AS term")
        )
        matched_terms = self.frequencies.attach(terms, ["term"], {"df": "df"}, "inner")
        idf = F.log1p((self.n_docs - F.col("df") + 0.5) / (F.col("df") + 0.5))
        weighted_terms = matched_terms.withColumn(
            "weight", idf * (self.k1 + 1)
        ).groupBy("id")
        weighted_terms = weighted_terms.agg(
            *to_agg_columns(terms="collect_set(struct(term, weight))")
        )
        return materialize(map_batches(weighted_terms, write_blocks, "file string"))


def _select_docs_with_id(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    docs = df.select(as_column(id_col).cast("long"), sanitize_text(text_col)).toDF(
        "id", TEXT
    )
    return docs.filter("id IS NOT NULL")


def _hash_documents(batches: Batches) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the ids, lengths and word hashes for each chunk of documents."""
    for batch in batches:
        ids = batch["id"].to_numpy()
        for chunk in chunk_texts(batch[TEXT]):
            words = Words.normalized(chunk)
            yield ids[: len(chunk)], words.per_text, words.hashes()
            ids = ids[len(chunk) :]


def _write_arrays(folder: ArrayFolder, **arrays: np.ndarray) -> pa.RecordBatch:
    """Write arrays to a new file and return its name as a row. Failed tasks leave orphan files."""
    name = uuid.uuid4().hex
    folder.write(name, **arrays)
    return pa.record_batch({"file": [name]})


def _search_shards(folder: ArrayFolder, k: int, batches: Batches) -> Batches:
    """Yield each shard's top ``k`` per query, reusing the pruning threshold across segments."""
    for task in (task for batch in batches for task in batch.to_pylist()):
        block = folder.read(task["block"])
        terms, inverse = np.unique(block["terms"].view(np.uint64), return_inverse=True)
        collectors = [TopK(k) for _ in block["ids"]]
        for name in task["segments"]:
            segment = Segment(**folder.read(name))
            posting_lists = segment.locate(terms)[inverse]
            matched_indices = np.flatnonzero(posting_lists >= 0)
            posting_lists = posting_lists[matched_indices]
            weights = block["weights"][matched_indices]
            bounds = pairwise(
                np.searchsorted(matched_indices, block["offsets"]).tolist()
            )
            for top_k, (start, end) in zip(collectors, bounds, strict=True):
                segment.search(posting_lists[start:end], weights[start:end], top_k)
        yield pa.record_batch(
            {
                QUERY_ID: np.repeat(
                    block["ids"], [len(top_k.ids) for top_k in collectors]
                ),
                DOC_ID: np.concatenate([top_k.ids for top_k in collectors]),
                "score": np.concatenate([top_k.scores for top_k in collectors]),
            }
        )
