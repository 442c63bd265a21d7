"""A quality classifier that lets a document's nearest labelled neighbours vote.

Texts become TF-IDF vectors of hashed terms, and a truncated SVD of the labelled ones gives a
latent-semantic space. The labelled vectors are broadcast, so scoring is one pass with no shuffle:
each block of documents is multiplied with all of them, and no neighbour is missed.

Besides the words themselves, terms describe how each word is written and how recently it was
used. Junk shows in those whatever its language.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.expressions import as_column
from panelcast.llm.arrays import argsort_hashes, mix64
from panelcast.llm.tasks import (
    DOC_ID,
    TEXT,
    Batches,
    bounded_sample,
    broadcast,
    map_batches,
    apply_text_udf,
    chunk_texts,
    sanitize_text,
)
from panelcast.llm.words import Words
from panelcast.sources.scratch import materialize, short_lived_tables

N_TERMS = 1 << 13

# The first buckets are for recency, the next for word shapes and the rest for words.
_RECENCY_TERMS = 8
_FORM_TERMS = 1024

# A byte's part in a word's shape: letters and digits by class, and any ASCII sign as itself.
_CHAR_CLASSES = {
    string.ascii_lowercase: "a",
    string.ascii_uppercase: "A",
    string.digits: "0",
}
_SHAPE_OF_BYTE = np.array(
    [
        ord(next((_CHAR_CLASSES[c] for c in _CHAR_CLASSES if chr(b) in c), chr(b)))
        for b in range(128)
    ]
    + [ord("a")] * 128,
    np.uint64,
)

_FIT_TASKS = 8
_POWER_ITERATIONS = 3
_OVERSAMPLING_DIMENSIONS = 16
_BLOCK_CELLS = 1 << 21


@dataclass(frozen=True)
class LatentSpace:
    """Maps texts to unit vectors; a text without words maps to zero."""

    idf: np.ndarray
    basis: np.ndarray

    @classmethod
    def fit(cls, texts: DataFrame, n_dimensions: int, seed: int) -> LatentSpace:
        """Find the leading singular vectors by subspace iteration, with one job per step."""
        uses = _sum_over_texts(
            texts, lambda piece: (_term_counts(piece) > 0).sum(axis=0), (N_TERMS,)
        )
        idf = np.log((1 + texts.count()) / (1 + uses)).astype(np.float32) + 1
        shape = (N_TERMS, n_dimensions + _OVERSAMPLING_DIMENSIONS)
        image = np.random.default_rng(seed).standard_normal(shape, np.float32)
        for _ in range(_POWER_ITERATIONS):
            trial = cls(idf, np.linalg.qr(image).Q.astype(np.float32))
            image = _sum_over_texts(texts, trial._gram_times_basis, shape)
        basis, strengths, _ = np.linalg.svd(image, full_matrices=False)
        basis *= strengths > 1e-5 * strengths[0]
        return cls(idf, basis[:, :n_dimensions].astype(np.float32))

    def embed(self, texts: pa.Array) -> np.ndarray:
        return _normalize_rows(self._tf_idf(texts) @ self.basis)

    def _tf_idf(self, texts: pa.Array) -> np.ndarray:
        return np.sqrt(_term_counts(texts), dtype=np.float32) * self.idf

    def _gram_times_basis(self, texts: pa.Array) -> np.ndarray:
        rows = _normalize_rows(self._tf_idf(texts))
        return rows.T @ (rows @ self.basis)


@dataclass(frozen=True)
class NeighbourClassifier:
    """Labelled examples in a latent space. Its size is fixed by the arguments of ``fit``."""

    space: LatentSpace
    vectors: np.ndarray
    labels: np.ndarray
    n_neighbours: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        *,
        label: str = "quality",
        doc_id: str = DOC_ID,
        text: str = TEXT,
        max_examples: int = 8192,
        n_dimensions: int = 64,
        n_neighbours: int = 9,
        seed: int = 42,
    ) -> NeighbourClassifier:
        """Learn from at most ``max_examples`` labelled documents, chosen by a hash of their id.

        ``labels`` has the id column and a ``label`` of 0 or 1. Any other label, a null id and an id
        without a document are ignored. A repeated id counts once, with its mean label and the text
        that sorts first.
        """
        texts = docs.select(as_column(doc_id), sanitize_text(text)).toDF("id", TEXT)
        marks = labels.select(as_column(doc_id), as_column(label).try_cast("double"))
        marks = (
            marks.toDF("id", "label")
            .filter("label IN (0, 1)")
            .join(texts, "id", "left_semi")
        )
        with short_lived_tables():
            marks = materialize(marks.groupBy("id").agg(F.avg("label").alias("label")))
            chosen = texts.join(
                F.broadcast(bounded_sample(marks, ["id"], max_examples)), "id"
            )
            examples = chosen.groupBy("id", "label").agg(F.min(TEXT).alias(TEXT))
            examples = examples.repartition(_FIT_TASKS, "id").sortWithinPartitions("id")
            examples = materialize(examples)
            space = LatentSpace.fit(examples.select(TEXT), n_dimensions, seed)
            vector = apply_text_udf(
                lambda t: pa.array(list(space.embed(t))), "array<float>", TEXT
            )
            found = (
                examples.select("id", "label", vector.alias("vector"))
                .toArrow()
                .sort_by("id")
            )
        vectors = (
            found["vector"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, n_dimensions)
        )
        return cls(space, vectors, found["label"].to_numpy(), n_neighbours)

    def score(
        self, docs: DataFrame, *, text: str = TEXT, name: str = "score"
    ) -> DataFrame:
        """Add, or replace, the column ``name``: the similarity-weighted share of votes for 1.

        Every example that ties with the last neighbour votes too. A text that resembles no example,
        such as a null or blank one, gets the share of 1 among the examples, or 0.5 without any.
        Only the whole text affects a score, and each row gives one row.
        """
        model = broadcast(docs.sparkSession, self)
        return docs.withColumn(
            name, apply_text_udf(lambda t: model.value._scores(t), "double", text)
        )

    def _scores(self, texts: pa.Array) -> pa.Array:
        if not len(self.labels):
            return pa.array(np.full(len(texts), 0.5))
        embedded = self.space.embed(texts)
        step = max(1, _BLOCK_CELLS // len(self.labels))
        blocks = (
            embedded[start : start + step] for start in range(0, len(embedded), step)
        )
        return pa.array(np.concatenate([self._vote(block) for block in blocks]))

    def _vote(self, block: np.ndarray) -> np.ndarray:
        cosines = block @ self.vectors.T
        last = -min(self.n_neighbours, len(self.labels))
        least = np.maximum(np.partition(cosines, last, axis=1)[:, last], 1e-6)
        rows, voters = np.divmod(
            np.flatnonzero(cosines >= least[:, None]), len(self.labels)
        )
        per_row = partial(np.bincount, rows, minlength=len(block))
        weights = cosines[rows, voters]
        cast = per_row(weights)
        in_favour = per_row(weights * self.labels[voters])
        undecided = np.full(len(block), self.labels.mean())
        return np.divide(in_favour, cast, out=undecided, where=cast > 0)


def _term_counts(texts: pa.Array) -> np.ndarray:
    """A row of ``N_TERMS`` counts per text."""
    words = Words.of(texts)
    hashes = words.lower_cased().hashes()
    owners = words.owners()
    terms = (
        _recency_buckets(hashes, owners),
        _RECENCY_TERMS + _shapes(words) % (_FORM_TERMS - _RECENCY_TERMS),
        _FORM_TERMS + hashes % (N_TERMS - _FORM_TERMS),
    )
    cells = np.concatenate([owners * N_TERMS + term.astype(np.int64) for term in terms])
    return np.bincount(cells, minlength=len(texts) * N_TERMS).reshape(-1, N_TERMS)


def _shapes(words: Words) -> np.ndarray:
    """A hash of the classes of each word's first two and last two bytes."""
    first, last = words.starts, words.ends - 1
    shapes = np.zeros(len(first), np.uint64)
    for at in (first, np.minimum(first + 1, last), np.maximum(last - 1, first), last):
        shapes = shapes << 8 | _SHAPE_OF_BYTE[words.data[at]]
    return mix64(shapes)


def _recency_buckets(hashes: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """How far back in its text each run of three words last stood, on a log scale; 0 if never."""
    runs = mix64(hashes ^ owners.astype(np.uint64))
    runs[2:] += 3 * runs[1:-1] + 9 * runs[:-2]
    runs[:2] = np.arange(len(runs[:2]))
    order = argsort_hashes(runs)
    again = np.flatnonzero(runs[order[1:]] == runs[order[:-1]])
    gaps = order[again + 1] - order[again]
    recency = np.zeros(len(hashes), np.int64)
    recency[order[again + 1]] = np.minimum(1 + np.log2(gaps) // 2, _RECENCY_TERMS - 1)
    return recency


def _normalize_rows(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def _sum_over_texts(
    texts: DataFrame, compute: Callable[[pa.Array], np.ndarray], shape: tuple[int, ...]
) -> np.ndarray:
    """The sum of ``compute`` over all pieces of the texts.

    A few tasks make one array each. Another adds those up, so that only one is collected.
    """

    def packed(parts: Iterable[np.ndarray]) -> Batches:
        total = sum(parts, np.zeros(shape)).astype(np.float32)
        yield pa.record_batch({"total": [total.tobytes()]})

    def per_task(batches: Batches) -> Batches:
        return packed(
            compute(piece) for batch in batches for piece in chunk_texts(batch[TEXT])
        )

    def overall(batches: Batches) -> Batches:
        totals = sorted(
            total for batch in batches for total in batch["total"].to_pylist()
        )
        return packed(
            np.frombuffer(total, np.float32).reshape(shape) for total in totals
        )

    totals = map_batches(texts.coalesce(_FIT_TASKS), per_task, "total binary")
    found = map_batches(totals.repartition(1), overall, totals.schema).collect()
    return (
        np.frombuffer(found[0].total, np.float32).reshape(shape)
        if found
        else np.zeros(shape)
    )
