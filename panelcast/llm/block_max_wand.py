"""Inverted index segment with block-max WAND search (Ding and Suel, 2011).

Block size varies by posting list (Mallia et al., 2017). A dense list has one block per range of 64
documents, which are ordered by length so that adjacent ones have similar scores. A sparse list has
one block per posting. Each block's maximum score is quantized to one byte, rounding up.

Cursors are vectorized rather than advanced one posting at a time, but WAND pruning is unchanged: a
document is scored only if the summed upper bounds of the lists at or before it reach the current
k-th best score. Bounds never underestimate true scores, so the top-k results are exact.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from panelcast.llm.arrays import (
    argsort_hashes,
    narrowed,
    sizes_to_offsets,
    concat_ranges,
    run_starts,
)

RANGE_DOCS = 64

# Term scores are rounded up to a multiple of this step. Their sums are then exact in any order, so
# identical documents get identical scores across shards.
SCORE_STEP = 2.0**-30

_QUANTIZATION_STEPS = 254

# Minimum average number of postings per range for a posting list to count as dense.
_DENSE_POSTINGS = 12


class TopK:
    """Collects the k highest-scoring documents, breaking ties by smallest id."""

    def __init__(self, k: int):
        self.k = k
        self.ids = np.zeros(0, np.int64)
        self.scores = np.zeros(0)
        self.n_scored = 0

    @property
    def threshold(self) -> float:
        """The minimum score a document needs to enter the top k."""
        return self.scores[-1] if len(self.scores) == self.k else SCORE_STEP

    def offer(self, ids: np.ndarray, scores: np.ndarray) -> None:
        self.n_scored += len(ids)
        ids = np.concatenate([self.ids, ids])
        scores = np.concatenate([self.scores, scores])
        top_indices = np.lexsort([ids, -scores])[: self.k]
        self.ids, self.scores = ids[top_indices], scores[top_indices]


@dataclass(frozen=True)
class Segment:
    """An index segment that maps sorted term hashes to contiguous posting lists.

    A dense term also has a row in the three ``block_`` tables, with one entry per range.
    ``block_members`` is a document bitmap, so a cursor can skip to a pivot without reading postings.
    """

    doc_ids: np.ndarray
    doc_norms: np.ndarray
    terms: np.ndarray
    term_postings: np.ndarray
    term_maxima: np.ndarray
    posting_docs: np.ndarray
    posting_counts: np.ndarray
    posting_maxima: np.ndarray
    dense_terms: np.ndarray
    block_postings: np.ndarray
    block_maxima: np.ndarray
    block_members: np.ndarray

    @classmethod
    def build(
        cls,
        doc_ids: np.ndarray,
        lengths: np.ndarray,
        norms: np.ndarray,
        tokens: np.ndarray,
    ) -> Segment:
        """Index the documents' token hashes. A posting scores ``weight * tf / (tf + norm)``."""
        by_length = np.argsort(lengths, kind="stable")
        tokens = tokens[
            concat_ranges(sizes_to_offsets(lengths)[by_length], lengths[by_length])
        ]
        order = argsort_hashes(tokens)
        terms = tokens[order]
        docs = np.repeat(narrowed(np.arange(len(lengths))), lengths[by_length]).take(
            order
        )

        posting_starts = run_starts(terms, docs)
        tf = narrowed(np.diff(posting_starts, append=len(terms)))
        terms = terms[posting_starts]
        docs = docs[posting_starts]
        norms = norms[by_length]
        impacts = (tf / (tf + norms[docs]) * _QUANTIZATION_STEPS).astype(np.uint8) + 1
        term_starts = run_starts(terms)
        sizes = np.diff(term_starts, append=len(terms))

        n_ranges = _n_ranges(len(lengths))
        dense_terms = np.flatnonzero(sizes >= _DENSE_POSTINGS * n_ranges)
        dense_idx = concat_ranges(term_starts[dense_terms], sizes[dense_terms])
        block_ids = np.repeat(
            np.arange(len(dense_terms)) * n_ranges, sizes[dense_terms]
        )
        block_ids += docs[dense_idx] // RANGE_DOCS
        blocks = run_starts(block_ids)

        def to_table(values: np.ndarray) -> np.ndarray:
            table = np.zeros(len(dense_terms) * n_ranges, values.dtype)
            table[block_ids[blocks]] = values
            return table

        return cls(
            doc_ids=doc_ids[by_length],
            doc_norms=norms,
            terms=terms[term_starts],
            term_postings=sizes_to_offsets(sizes).astype(np.int32),
            term_maxima=np.maximum.reduceat(impacts, term_starts),
            posting_docs=docs,
            posting_counts=tf,
            posting_maxima=impacts,
            dense_terms=dense_terms,
            block_postings=to_table(dense_idx[blocks].astype(np.int32)),
            block_maxima=to_table(np.maximum.reduceat(impacts[dense_idx], blocks)),
            block_members=to_table(
                np.bitwise_or.reduceat(_doc_bitmask(docs[dense_idx]), blocks)
            ),
        )

    def document_frequencies(self) -> np.ndarray:
        return np.diff(self.term_postings)

    def locate(self, terms: np.ndarray) -> np.ndarray:
        """Return each term's id (the index of its posting list), or -1 if it is not indexed."""
        term_ids = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        return np.where(self.terms[term_ids] == terms, term_ids, -1)

    def search(self, term_ids: np.ndarray, weights: np.ndarray, top_k: TopK) -> None:
        """Update ``top_k`` with every document that could rank in it for the given query terms."""
        sizes = self.term_postings.take(term_ids + 1) - self.term_postings.take(
            term_ids
        )
        order = np.argsort(-sizes)
        term_ids = term_ids.take(order)
        weights = weights.take(order)
        sizes = sizes.take(order)

        # The longest lists are non-essential while their summed bounds stay below the threshold.
        # They cannot produce a pivot alone, so they are only probed at pivots from other lists.
        cum_bounds = np.cumsum(
            _quantization_scales(weights) * self.term_maxima.take(term_ids)
        )
        split = np.searchsorted(cum_bounds, top_k.threshold)
        if split == len(term_ids):
            return
        split = min(
            split,
            np.count_nonzero(sizes >= _DENSE_POSTINGS * _n_ranges(len(self.doc_ids))),
        )
        non_essential = _NonEssentialCursors(self, term_ids[:split], weights[:split])
        essential = _EssentialCursors(
            self, term_ids[split:], weights[split:], sizes[split:]
        )

        # Apply non-essential block bounds to whole ranges first, then refine by block membership.
        bounds = essential.bounds()
        coarse_bounds = (
            bounds.reshape(-1, RANGE_DOCS) + non_essential.range_bounds()[:, None]
        )
        pivots = np.flatnonzero(coarse_bounds >= top_k.threshold)
        bounds = bounds.take(pivots) + non_essential.bounds(pivots)
        pending = np.flatnonzero(bounds >= top_k.threshold)

        # Score the pivots with the highest bounds first, as they raise the threshold for the rest.
        pending = pending[np.argsort(-bounds[pending])]
        batch_size = 4 * top_k.k
        while len(pending):
            docs = pivots[pending[:batch_size]]
            pending = pending[batch_size:]
            batch_size = 8 * batch_size
            top_k.offer(
                self.doc_ids[docs], essential.scores(docs) + non_essential.scores(docs)
            )
            pending = pending[bounds[pending] >= top_k.threshold]

    def score(
        self, postings: np.ndarray, docs: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Return each posting's contribution to its document's score."""
        tf = self.posting_counts.take(postings).astype(np.float64)
        saturation = tf / (tf + self.doc_norms.take(docs))
        return np.ceil(weights * saturation / SCORE_STEP) * SCORE_STEP


class _EssentialCursors:
    """Cursors over lists in which any document can be a pivot. Only pivot postings are scored."""

    def __init__(
        self,
        segment: Segment,
        term_ids: np.ndarray,
        weights: np.ndarray,
        sizes: np.ndarray,
    ):
        self._segment = segment
        self._weights = weights
        self._sizes = sizes
        self._postings = concat_ranges(segment.term_postings.take(term_ids), sizes)
        self._docs = segment.posting_docs.take(self._postings).astype(np.int64)
        self._n_slots = _n_ranges(len(segment.doc_ids)) * RANGE_DOCS

    def bounds(self) -> np.ndarray:
        """Return each document's upper bound: the summed maxima of the blocks containing it."""
        bounds = np.repeat(_quantization_scales(self._weights), self._sizes)
        bounds *= self._segment.posting_maxima.take(self._postings)
        return np.bincount(self._docs, bounds, self._n_slots)

    def scores(self, docs: np.ndarray) -> np.ndarray:
        is_candidate = np.zeros(self._n_slots, bool)
        is_candidate[docs] = True
        hits = np.flatnonzero(is_candidate.take(self._docs))
        weights = np.repeat(
            self._weights, np.diff(np.searchsorted(hits, sizes_to_offsets(self._sizes)))
        )
        scores = self._segment.score(self._postings[hits], self._docs[hits], weights)
        return np.bincount(self._docs[hits], scores, self._n_slots)[docs]


class _NonEssentialCursors:
    """Cursors over dense lists. Only block maxima and bitmaps are read until a pivot is scored."""

    def __init__(self, segment: Segment, term_ids: np.ndarray, weights: np.ndarray):
        self._segment, self._weights = segment, weights
        rows = np.searchsorted(segment.dense_terms, term_ids)
        self._starts, self._members, self._maxima = (
            table.reshape(-1, _n_ranges(len(segment.doc_ids))).take(rows, axis=0)
            for table in (
                segment.block_postings,
                segment.block_members,
                segment.block_maxima,
            )
        )

    def range_bounds(self) -> np.ndarray:
        return _quantization_scales(self._weights) @ self._maxima

    def bounds(self, docs: np.ndarray) -> np.ndarray:
        maxima = self._maxima.take(docs // RANGE_DOCS, axis=1)
        return _quantization_scales(self._weights) @ (maxima * self._holds(docs))

    def scores(self, docs: np.ndarray) -> np.ndarray:
        rows, doc_idx = np.nonzero(self._holds(docs))
        blocks = (rows, docs[doc_idx] // RANGE_DOCS)
        hit_docs = docs[doc_idx]
        offsets = np.bitwise_count(self._members[blocks] & (_doc_bitmask(hit_docs) - 1))
        scores = self._segment.score(
            self._starts[blocks] + offsets, hit_docs, self._weights[rows]
        )
        return np.bincount(doc_idx, scores, len(docs))

    def _holds(self, docs: np.ndarray) -> np.ndarray:
        bitmap_bytes = self._members.view(np.uint8).take(docs >> 3, axis=1)
        return bitmap_bytes & (1 << (docs & 7)).astype(np.uint8) != 0


def _n_ranges(n_docs: int) -> int:
    return -(-n_docs // RANGE_DOCS)


def _quantization_scales(weights: np.ndarray) -> np.ndarray:
    """Return the score per quantization step, padded to allow for score rounding."""
    return weights / _QUANTIZATION_STEPS + 2 * SCORE_STEP


def _doc_bitmask(docs: np.ndarray) -> np.ndarray:
    return np.uint64(1) << (docs & (RANGE_DOCS - 1)).astype(np.uint64)
