"""Detect benchmark text in training documents with spaced seeds, allowing word substitutions.

A seed is the hash of a window of words under a fixed mask that ignores some positions. The masks
are chosen so that, wherever the allowed substitutions occur, at least one mask ignores them all.
The benchmark and corpus are joined on seed, and each hit is then verified by comparing the full
windows word by word.

A size-bounded Bloom filter drops seeds that cannot match before the shuffle. Passages are
deduplicated, so one that appears in many documents is joined and verified only once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.expressions import (
    to_agg_columns,
    as_column,
    with_sql_columns,
    unique_column_name,
)
from panelcast.llm.arrays import to_list_array, mix64, sizes_to_offsets, concat_ranges
from panelcast.llm.tasks import (
    TEXT,
    Batches,
    broadcast,
    map_batches,
    apply_text_udf,
    chunk_slices,
    to_struct_array,
    sanitize_text,
)
from panelcast.llm.words import Words, normalized_word_lists
from panelcast.operators.lookup import LookupTable
from panelcast.sources.scratch import materialize

# Padding value for window positions past the end of a text.
_PAD_HASH = 0

_BLOOM_BITS_PER_SEED = 32
_BLOOM_LOG_BITS_RANGE = (23, 28)
_BLOOM_PROBES = 6

_SEED_BATCH_WORDS = 1 << 15


@dataclass(frozen=True)
class SpacedSeeds:
    """Defines an overlap as ``window`` aligned words with at most ``substitutions`` mismatches.

    Benchmark items shorter than the window must match exactly and in full. Items with fewer than
    ``min_words`` words are too common to indicate contamination and are never matched.
    """

    window: int = 13
    substitutions: int = 2
    min_words: int = 8

    def __post_init__(self):
        if (
            not 0 <= self.substitutions <= self.window - 2
            or not 1 <= self.min_words <= self.window
        ):
            raise ValueError(
                "A window needs two unchanged words, and min_words must fit into it"
            )

    @property
    def masks(self) -> list[list[int]]:
        """The window positions included in each mask.

        Positions are assigned round-robin to ``substitutions + 2`` groups, so at least two groups
        contain no substitution. There is one mask for every pair of groups.
        """
        n_groups = self.substitutions + 2
        pairs = combinations(range(n_groups), 2)
        return [
            [pos for pos in range(self.window) if pos % n_groups in pair]
            for pair in pairs
        ]

    def padded(
        self, word_hashes: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Right-pad each text so its last window fits, and return the new hashes and offsets."""
        pad_positions = np.repeat(offsets[1:], self.window)
        return np.insert(
            word_hashes, pad_positions, _PAD_HASH
        ), offsets + self.window * np.arange(len(offsets))

    def seeds(self, padded: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the required word count and the seed at every position, for each mask.

        The last result is for items shorter than the window.
        """
        n_windows = len(padded) - self.window + 1
        mask_specs = [(self.window, mask) for mask in self.masks]
        for mask_index, (n_words, mask) in enumerate(
            [*mask_specs, (self.min_words, range(self.min_words))]
        ):
            seeds = np.full(n_windows, mask_index, np.uint64)
            for pos, multiplier in zip(mask, mix64(np.array(mask)) | 1, strict=True):
                seeds += padded[pos : pos + n_windows] * multiplier
            yield n_words, seeds


def with_benchmark_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    seeds: SpacedSeeds = SpacedSeeds(),
    *,
    text: str = TEXT,
    item_id: str = "item_id",
    item_text: str = TEXT,
    name: str = "overlaps",
) -> DataFrame:
    """Add or replace column ``name`` with an array of the overlaps in each row's full text.

    Texts are tokenized with ``Words.normalized``. Overlapping or adjacent matches are merged into
    a struct of ``start``, ``end`` (0-based word offsets, end exclusive) and ``item_ids``. A window
    shared by several items reports the smallest id. Null or blank texts on either side match
    nothing, and neither does an empty benchmark. The output has one row per input row, and
    identical texts get identical results.
    """
    item_words = apply_text_udf(normalized_word_lists, "array<long>", item_text)
    items = benchmark.select(as_column(item_id), item_words).toDF("key", "words")
    item_seeds = _explode_seeds(items, seeds, None)
    item_seeds = item_seeds.groupBy("seed", "window").agg(F.min("key").alias("item"))
    item_seeds = LookupTable.store(item_seeds, ["seed", "window"])
    bloom = broadcast(
        docs.sparkSession, _BloomFilter.of(item_seeds.table.select("seed"))
    )

    join_keys = [F.xxhash64(sanitize_text(text)), F.octet_length(sanitize_text(text))]
    passages = apply_text_udf(
        lambda texts: _find_candidate_passages(texts, seeds, bloom.value),
        "array<struct<offset: long, words: array<long>>>",
        text,
    )
    candidates = docs.select(*join_keys, passages).toDF("content", "size", "passages")
    candidates = candidates.selectExpr("content", "size", "inline(passages)").distinct()
    candidates = materialize(candidates.withColumn("key", F.xxhash64("words")))

    passage_seeds = _explode_seeds(
        candidates.select("key", "words").distinct(), seeds, bloom
    )
    verified_spans = LookupTable.store(
        _merge_hits(_find_verified_hits(passage_seeds, item_seeds, seeds)), ["key"]
    )
    shift_span_sql = (
        "s -> struct(s.start + offset AS start, s.end + offset AS end, s.item_ids)"
    )
    overlaps_by_text = (
        verified_spans.attach(candidates, ["key"], {"spans": "spans"}, "inner")
        .groupBy("content", "size")
        .agg(
            *to_agg_columns(
                found=f"sort_array(flatten(collect_list(transform(spans, {shift_span_sql}))))"
            )
        )
    )
    overlaps_by_text = LookupTable.store(overlaps_by_text, ["content", "size"])
    annotated_docs = overlaps_by_text.attach(
        docs.drop(name), join_keys, {name: "found"}
    )
    return annotated_docs.withColumn(name, F.coalesce(as_column(name), F.array()))


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    seeds: SpacedSeeds = SpacedSeeds(),
    **columns: str,
) -> DataFrame:
    """Drop rows where ``with_benchmark_overlaps`` finds an overlap, preserving all columns."""
    overlaps_col = unique_column_name(docs, "_overlaps")
    annotated_docs = with_benchmark_overlaps(
        docs, benchmark, seeds, name=overlaps_col, **columns
    )
    return annotated_docs.filter(F.size(overlaps_col) == 0).drop(overlaps_col)


@dataclass(frozen=True)
class _BloomFilter:
    """A Bloom filter of benchmark seeds, capped at 32 MiB.

    A benchmark too large for the cap only sends more false positives to the join.
    """

    bits: np.ndarray

    @classmethod
    def of(cls, seeds: DataFrame) -> _BloomFilter:
        n_seeds = seeds.count()
        log_bits = int(
            np.clip(
                (n_seeds * _BLOOM_BITS_PER_SEED).bit_length(), *_BLOOM_LOG_BITS_RANGE
            )
        )

        def compute_bit_indices(batches: Batches) -> Batches:
            for batch in batches:
                hashes = batch["seed"].to_numpy().view(np.uint64)
                for _ in range(_BLOOM_PROBES):
                    yield pa.record_batch(
                        {"bit": (hashes >> (64 - log_bits)).view(np.int64)}
                    )
                    hashes = mix64(hashes)

        bit_words = map_batches(seeds, compute_bit_indices, "bit long").groupBy(
            F.expr("bit div 64 AS word")
        )
        bit_words = bit_words.agg(
            *to_agg_columns(bits="bit_or(shiftleft(1L, int(bit % 64)))")
        ).toArrow()
        bits = np.zeros(2**log_bits // 64, "<i8")
        bits[bit_words["word"].to_numpy()] = bit_words["bits"].to_numpy()
        return cls(bits.view(np.uint8))

    def passing(self, seeds: np.ndarray) -> np.ndarray:
        """Return the positions of the seeds that may be in the filter."""
        positions = np.arange(len(seeds))
        shift = 65 - (8 * len(self.bits)).bit_length()
        for _ in range(_BLOOM_PROBES):
            bit_indices = (seeds >> shift).view(np.int64)
            is_set = (
                self.bits.take(bit_indices >> 3) >> (bit_indices.astype(np.uint8) & 7)
                & 1
            )
            matches = np.flatnonzero(is_set.view(bool))
            positions = positions[matches]
            seeds = mix64(seeds[matches])
        return positions


def _filter_in_bounds_starts(
    padded: np.ndarray, starts: np.ndarray, n_words: int
) -> np.ndarray:
    return starts[
        (padded[starts] != _PAD_HASH) & (padded[starts + n_words - 1] != _PAD_HASH)
    ]


def _find_candidate_passages(
    texts: pa.Array, seeds: SpacedSeeds, bloom: _BloomFilter
) -> pa.Array:
    """Return each text's word spans covered by windows with a seed that passes the Bloom filter."""
    words = Words.normalized(texts)
    padded, offsets = seeds.padded(words.hashes(), words.offsets)
    is_hit = np.zeros(len(padded), bool)
    for n_words, hashes in seeds.seeds(padded):
        is_hit[_filter_in_bounds_starts(padded, bloom.passing(hashes), n_words)] = True
    is_covered = is_hit.copy()
    for shift in range(1, seeds.window):
        is_covered[shift:] |= is_hit[:-shift]
    is_covered &= padded != _PAD_HASH

    starts, ends = np.flatnonzero(np.diff(is_covered, prepend=False)).reshape(-1, 2).T
    passages = to_struct_array(
        offset=starts - offsets[np.searchsorted(offsets, starts, "right") - 1],
        words=to_list_array(
            padded[is_covered].view(np.int64), sizes_to_offsets(ends - starts)
        ),
    )
    return to_list_array(passages, np.searchsorted(starts, offsets))


def _explode_seeds(
    texts: DataFrame, seeds: SpacedSeeds, bloom: Broadcast | None
) -> DataFrame:
    """Explode rows of ``key`` and ``words`` into one row per seed, with its window and start.

    With a Bloom filter, emit only the seeds that pass it. Without one, treat the rows as benchmark
    items.
    """

    def explode_batch(batch: pa.RecordBatch) -> Batches:
        sizes = batch["words"].value_lengths().to_numpy()
        word_hashes = batch["words"].flatten().to_numpy().view(np.uint64)
        padded, offsets = seeds.padded(word_hashes, sizes_to_offsets(sizes))
        for mask_index, (n_words, hashes) in enumerate(seeds.seeds(padded)):
            if bloom:
                starts = bloom.value.passing(hashes)
            elif mask_index < len(seeds.masks):
                starts = np.arange(len(hashes))
            else:
                starts = offsets[:-1][sizes < seeds.window]
            starts = _filter_in_bounds_starts(padded, starts, n_words)
            for chunk_starts in np.array_split(
                starts, 1 + len(starts) // _SEED_BATCH_WORDS
            ):
                row_indices = np.searchsorted(offsets, chunk_starts, "right") - 1
                widths = np.full(len(chunk_starts), seeds.window)
                windows = to_list_array(
                    padded.view(np.int64)[concat_ranges(chunk_starts, widths)],
                    sizes_to_offsets(widths),
                )
                position_columns = {
                    "key": batch["key"].take(row_indices),
                    "start": chunk_starts - offsets[row_indices],
                }
                seed_columns = {
                    "seed": hashes[chunk_starts].view(np.int64),
                    "window": windows,
                }
                yield pa.record_batch(position_columns | seed_columns)

    def explode_partition(batches: Batches) -> Batches:
        for batch in batches:
            sizes = batch["words"].value_lengths().to_numpy()
            for row_slice in chunk_slices(sizes, _SEED_BATCH_WORDS, _SEED_BATCH_WORDS):
                yield from explode_batch(batch[row_slice])

    key_ddl = texts.select("key").schema.toDDL()
    return map_batches(
        texts,
        explode_partition,
        f"{key_ddl}, start long, seed long, window array<long>",
    )


def _find_verified_hits(
    passage_seeds: DataFrame, item_seeds: LookupTable, seeds: SpacedSeeds
) -> DataFrame:
    """Join passage and item windows on seed, keeping hits within the substitution limit."""
    mismatches_sql = " + ".join(
        f"int(wanted[{pos}] NOT IN ({_PAD_HASH}, window[{pos}]))"
        for pos in range(seeds.window)
    )
    max_mismatches_sql = (
        f"if(wanted[{seeds.window - 1}] = {_PAD_HASH}, 0, {seeds.substitutions})"
    )
    item_windows = item_seeds.table.withColumnRenamed("window", "wanted")
    hits = passage_seeds.join(
        F.broadcast(item_windows) if item_seeds.is_small else item_windows, "seed"
    )
    end_sql = f"start + size(array_remove(wanted, {_PAD_HASH})) AS end"
    return (
        hits.filter(f"{mismatches_sql} <= {max_mismatches_sql}")
        .selectExpr("key", "start", end_sql, "item")
        .distinct()
    )


def _merge_hits(hits: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent hits into ``spans``, returning one row per passage."""
    window_spec_prefix = "PARTITION BY key ORDER BY start, end, item ROWS BETWEEN UNBOUNDED PRECEDING AND"
    hits_with_span_id = with_sql_columns(
        hits,
        {"reached": f"max(end) OVER ({window_spec_prefix} 1 PRECEDING)"},
        {"span": f"count_if(start > reached) OVER ({window_spec_prefix} CURRENT ROW)"},
    )
    spans = hits_with_span_id.groupBy("key", "span").agg(
        *to_agg_columns(
            start="min(start)", end="max(end)", item_ids="sort_array(collect_set(item))"
        )
    )
    return spans.groupBy("key").agg(
        *to_agg_columns(spans="collect_list(struct(start, end, item_ids))")
    )
