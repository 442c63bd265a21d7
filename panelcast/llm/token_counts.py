"""Exact token counts using a two-tier lookup of pre-token lengths.

Text is split into pre-tokens at spaces that no token can span, so its token count is the sum over
its pre-tokens. Frequent pre-tokens are looked up in a small broadcast hash table. The rest go
through a per-worker cache, and only cache misses reach the tokenizer. Pre-tokens are never shuffled.
"""

from __future__ import annotations

import os
from collections.abc import Iterable
from dataclasses import dataclass, field
from functools import cached_property
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.arrays import run_sums
from panelcast.llm.shared_files import open_file
from panelcast.llm.tasks import (
    TEXT,
    Batches,
    broadcast,
    map_batches,
    apply_text_udf,
    chunk_texts,
    sanitize_text,
)
from panelcast.llm.words import Words, utf8_bytes

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

_SPACE = 0x20
_SPACE_MARK = "▁"

# UTF-8 lead bytes of all non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)

# Inputs used to detect tokenizers that merge across spaces or rewrite them.
_PROBE_TEXTS = (" ", "  it's  one of the,\n\n  1 000 \tété ▁ x ", "a b  c   <s> .\r\n")

_SAMPLING_TASKS = 8


@dataclass(frozen=True)
class _SentencePiece:
    """SentencePiece adapter. Pre-tokens omit their leading space, as the tokenizer prepends one."""

    model: bytes

    @cached_property
    def _processor(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.model)

    def split(self, texts: pa.Array) -> Words:
        data, text_offsets = utf8_bytes(pc.replace_substring(texts, _SPACE_MARK, " "))
        space_run_starts = (
            np.flatnonzero((data[1:] == _SPACE) & (data[:-1] != _SPACE)) + 1
        )
        return _split_at_spaces(data, text_offsets, space_run_starts, n_dropped=1)

    def count_texts(self, texts: list[str]) -> list[int]:
        return list(map(len, self._processor.encode(texts, num_threads=1)))

    def count_pre_tokens(self, pre_tokens: list[str]) -> list[int]:
        """Count tokens per pre-token. An empty one is a single trailing space and counts as 1."""
        return [count or 1 for count in self.count_texts(pre_tokens)]


@dataclass(frozen=True)
class _TokenizersJson:
    """Tokenizers adapter. Pre-tokens start at the last space before a visible character."""

    model: bytes

    @cached_property
    def _tokenizer(self) -> tokenizers.Tokenizer:
        tokenizer = tokenizers.Tokenizer.from_buffer(self.model)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def split(self, texts: pa.Array) -> Words:
        data, text_offsets = utf8_bytes(texts)
        word_starts = np.flatnonzero((data[:-1] == _SPACE) & (data[1:] > _SPACE)) + 1
        is_safe = ~np.isin(data[word_starts], _UNICODE_SPACE_LEAD_BYTES) & ~np.isin(
            word_starts, text_offsets
        )
        return _split_at_spaces(
            data, text_offsets, word_starts[is_safe] - 1, n_dropped=0
        )

    def count_texts(self, texts: list[str]) -> list[int]:
        return [
            len(self._tokenizer.encode(text, add_special_tokens=False))
            for text in texts
        ]

    count_pre_tokens = count_texts


_TOKENIZERS_BY_SUFFIX = {".model": _SentencePiece, ".json": _TokenizersJson}


@dataclass(frozen=True)
class TokenCounter:
    """Counts tokens using a tokenizer and a direct-mapped table of frequent pre-token lengths."""

    tokenizer: _SentencePiece | _TokenizersJson
    keys: np.ndarray
    lengths: np.ndarray
    cache_size: int
    _cache: dict[int, int] = field(default_factory=dict, repr=False)

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        tokenizer_file: str,
        *,
        text: str = TEXT,
        table_bits: int = 20,
        sample_docs: int = 8192,
        cache_size: int = 500_000,
    ) -> TokenCounter:
        """Build a table of ``2 ** table_bits`` nine-byte slots from about ``sample_docs`` texts.

        Sampling affects only lookup speed, never the counts. ``tokenizer_file`` is a SentencePiece
        ``.model`` or a Tokenizers ``.json``; a bare filename is resolved against ``TOKENIZER_DIR``.
        Raises ``ValueError`` if the tokenizer's counts are not additive over pre-tokens.
        """
        tokenizer = _load_tokenizer(tokenizer_file)
        sample_df = docs.select(sanitize_text(text).alias(TEXT))
        sample_df = sample_df.sample(
            min(1.0, sample_docs / max(docs.count(), 1)), seed=0
        )

        def find_frequent_pre_tokens(batches: Batches) -> Batches:
            text_chunks = (
                chunk for batch in batches for chunk in chunk_texts(batch[TEXT])
            )
            return _frequent_pre_tokens(
                text_chunks, tokenizer, 2**table_bits // _SAMPLING_TASKS
            )

        sample_df = sample_df.repartition(_SAMPLING_TASKS)
        frequencies = map_batches(
            sample_df, find_frequent_pre_tokens, "key long, uses long, length long"
        )
        frequencies = (
            frequencies.filter("length < 256").toArrow().group_by(["key", "length"])
        )
        frequencies = frequencies.aggregate([("uses", "sum")]).sort_by(
            [("uses_sum", "descending")]
        )

        # Resolve slot collisions by keeping the most frequent pre-token.
        hashes = frequencies["key"].to_numpy().view(np.uint64)
        slots, first_indices = np.unique(hashes % 2**table_bits, return_index=True)
        keys = np.zeros(2**table_bits, np.uint64)
        lengths = np.zeros(2**table_bits, np.uint8)
        keys[slots], lengths[slots] = (
            hashes[first_indices],
            frequencies["length"].to_numpy()[first_indices],
        )
        return cls(tokenizer, keys, lengths, cache_size)

    def count(self, docs: DataFrame, *, text: str = TEXT) -> DataFrame:
        """Add or replace ``n_bytes`` and ``n_tokens``, computed over each row's full text.

        Counts match the tokenizer's, excluding BOS, EOS and padding tokens. Null text is treated
        as empty and has no tokens. Pre-tokens are identified by 64-bit hashes.
        """
        broadcast_counter = broadcast(docs.sparkSession, self)
        n_bytes = F.octet_length(sanitize_text(text)).cast("long")
        n_tokens = apply_text_udf(
            lambda texts: broadcast_counter.value._totals(texts), "long", text
        )
        return docs.withColumns({"n_bytes": n_bytes, "n_tokens": n_tokens})

    def _totals(self, texts: pa.Array) -> pa.Array:
        pre_tokens = self.tokenizer.split(texts)
        hashes = pre_tokens.hashes()
        slots = (hashes & (len(self.keys) - 1)).view(np.int64)
        lengths = self.lengths[slots].astype(np.int64)
        misses = np.flatnonzero(self.keys[slots] != hashes)
        unique_hashes, first_indices, inverse = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        lengths[misses] = self._cached_lengths(
            unique_hashes, pre_tokens, misses[first_indices]
        )[inverse]
        return pa.array(run_sums(lengths, pre_tokens.offsets))

    def _cached_lengths(
        self, hashes: np.ndarray, pre_tokens: Words, indices: np.ndarray
    ) -> np.ndarray:
        lengths = np.fromiter(
            map(self._cache.get, hashes.tolist(), repeat(-1)), np.int64
        )
        misses = np.flatnonzero(lengths < 0)
        if len(misses):
            lengths[misses] = self.tokenizer.count_pre_tokens(
                pre_tokens.strings(indices[misses])
            )
            self._cache.update(
                zip(hashes[misses].tolist(), lengths[misses].tolist(), strict=True)
            )
        if len(self._cache) > self.cache_size:
            self._cache.clear()
        return lengths


def _load_tokenizer(tokenizer_file: str) -> _SentencePiece | _TokenizersJson:
    tokenizer_cls = _TOKENIZERS_BY_SUFFIX.get(os.path.splitext(tokenizer_file)[1])
    if tokenizer_cls is None:
        raise ValueError(
            f"A tokenizer file ends in {' or '.join(_TOKENIZERS_BY_SUFFIX)}: {tokenizer_file}"
        )
    if "/" not in tokenizer_file:
        tokenizer_file = f"{os.environ[TOKENIZER_DIR_ENV_VAR]}/{tokenizer_file}"
    with open_file(tokenizer_file) as source:
        model = source.read()
    probe_tokenizer = tokenizer_cls(model)
    pre_tokens = probe_tokenizer.split(pa.array(_PROBE_TEXTS))
    lengths = np.array(
        probe_tokenizer.count_pre_tokens(
            pre_tokens.strings(np.arange(len(pre_tokens.starts)))
        )
    )
    if run_sums(lengths, pre_tokens.offsets).tolist() != probe_tokenizer.count_texts(
        list(_PROBE_TEXTS)
    ):
        raise ValueError(f"The tokens of {tokenizer_file} depend on text across spaces")
    return tokenizer_cls(model)


def _split_at_spaces(
    data: np.ndarray,
    text_offsets: np.ndarray,
    space_offsets: np.ndarray,
    n_dropped: int,
) -> Words:
    """Split before each given space, unless it starts a text, and skip ``n_dropped`` bytes there."""
    is_text_start, is_boundary = np.zeros((2, len(data) + 1), bool)
    is_text_start[text_offsets] = is_boundary[text_offsets] = is_boundary[
        space_offsets
    ] = True
    boundaries = np.flatnonzero(is_boundary)
    starts = boundaries[:-1] + n_dropped * ~is_text_start[boundaries[:-1]]
    return Words(
        data, starts, boundaries[1:], np.searchsorted(boundaries, text_offsets)
    )


def _frequent_pre_tokens(
    text_chunks: Iterable[pa.Array],
    tokenizer: _SentencePiece | _TokenizersJson,
    top_k: int,
) -> Batches:
    """Yield hash, frequency and length of frequent pre-tokens, pruning to ``top_k`` after each chunk."""
    count_tables = []
    for chunk in text_chunks:
        pre_tokens = tokenizer.split(chunk)
        keys, first_indices, counts = np.unique(
            pre_tokens.hashes(), return_index=True, return_counts=True
        )
        strings = pa.array(pre_tokens.strings(first_indices), pa.large_string())
        count_tables.append(
            pa.table({"key": keys.view(np.int64), TEXT: strings, "uses": counts})
        )
        merged = pa.concat_tables(count_tables).group_by(
            ["key", TEXT], use_threads=False
        )
        merged = merged.aggregate([("uses", "sum")]).rename_columns(
            {"uses_sum": "uses"}
        )
        count_tables = [merged.sort_by([("uses", "descending")])[:top_k]]
    for batch in (
        batch for table in count_tables for batch in table.to_batches() if len(batch)
    ):
        lengths = tokenizer.count_pre_tokens(batch[TEXT].to_pylist())
        yield batch.drop_columns(TEXT).append_column(
            "length", pa.array(lengths, pa.int64())
        )
