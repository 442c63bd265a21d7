"""Aggregate n-gram counts across a corpus, shuffling about four bytes per n-gram.

A corpus has nearly as many distinct n-grams as words, so one Spark row per n-gram would be several
times larger than the text. Tasks therefore pre-aggregate counts and shuffle them as compressed
columnar blocks. Shards are ranges of the full n-gram hash, avoiding skew from any word or context.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame

from panelcast.llm.arrays import argsort_hashes, narrowed, run_starts
from panelcast.llm.hash_arrays import group_by_prefix, row_hashes
from panelcast.llm.tasks import Batches, map_batches

_BLOCK_SCHEMA = "target int, ids array<array<binary>>, counts array<array<binary>>"


@dataclass(frozen=True)
class Tally:
    """Id and count columns with one row per distinct id tuple, sorted by ``hashes``."""

    hashes: np.ndarray
    ids: Sequence[np.ndarray]
    counts: Sequence[np.ndarray]

    @classmethod
    def of(
        cls, ids: Sequence[np.ndarray], counts: Sequence[np.ndarray] | None = None
    ) -> Tally:
        """Group by ``ids`` and sum ``counts``, or count rows if ``counts`` is omitted."""
        hashes = row_hashes(ids)
        order = argsort_hashes(hashes)
        hashes = hashes[order]
        starts = run_starts(hashes)
        if counts is None:
            sums = [np.diff(starts, append=len(order))]
        else:
            sums = (
                np.add.reduceat(c.take(order), starts, dtype=np.uint64) for c in counts
            )
        first_indices = order[starts]
        return cls(
            hashes[starts],
            [column.take(first_indices) for column in ids],
            [*map(narrowed, sums)],
        )


@dataclass(frozen=True)
class TallyShuffle:
    """Shuffles and merges partial counts into ``2 ** shard_bits`` shards.

    Each task's fan-out is limited to ``2 ** hop_bits`` partitions to keep blocks large. With more
    shards than that, the shuffle takes several rounds, each partitioning on further hash bits.
    """

    shard_bits: int
    hop_bits: int

    def send(
        self, df: DataFrame, count_fn: Callable[[Batches], Iterable[Tally]]
    ) -> DataFrame:
        """Apply ``count_fn`` to each partition and encode the results as shuffle blocks."""
        return self._hop(df, count_fn, self.hop_bits)

    def reduce(
        self, blocks: DataFrame, reduce_fn: Callable[[int, Tally | None], Tally | None]
    ) -> DataFrame:
        """Call ``reduce_fn`` with each shard's index and merged counts, or None if it is empty.

        Any counts it returns are encoded as blocks for the next shuffle.
        """

        def reduce_shard(batches: Batches) -> Iterator[Tally]:
            shard = TaskContext.get().partitionId()
            if result := reduce_fn(shard, next(_merge_shuffle_blocks(batches), None)):
                yield result

        for prefix_bits in range(self.hop_bits, self.shard_bits, self.hop_bits):
            blocks = self._hop(
                self._delivered(blocks),
                _merge_shuffle_blocks,
                prefix_bits + self.hop_bits,
            )
        return self.send(self._delivered(blocks), reduce_shard)

    def _delivered(self, blocks: DataFrame) -> DataFrame:
        return blocks.repartitionById(2**self.shard_bits, "target")

    def _hop(self, df: DataFrame, count_fn: Callable, prefix_bits: int) -> DataFrame:
        prefix_bits = min(prefix_bits, self.shard_bits)
        return map_batches(
            df, partial(self._blocks, count_fn, prefix_bits), _BLOCK_SCHEMA
        )

    def _blocks(
        self, count_fn: Callable, prefix_bits: int, batches: Batches
    ) -> Batches:
        salt_bits = self.shard_bits - prefix_bits
        salt = TaskContext.get().partitionId() % 2**salt_bits
        for tally in count_fn(batches):
            for prefix, row_slice in group_by_prefix(tally.hashes, prefix_bits):
                yield _packed(prefix << salt_bits | salt, tally, row_slice)


def _packed(target: int, tally: Tally, row_slice: slice) -> pa.RecordBatch:
    """Build a compressed block, sorted by the first id column so it can be delta-encoded."""
    order = np.argsort(tally.ids[0][row_slice])
    ids, counts = (
        [c[row_slice].take(order) for c in columns]
        for columns in (tally.ids, tally.counts)
    )
    ids[0][1:] = np.diff(ids[0])
    compress = zstandard.ZstdCompressor(level=1).compress

    def encode_column(column: np.ndarray) -> list[bytes]:
        byte_planes = narrowed(column).view(np.uint8).reshape(len(column), -1).T
        return [compress(plane.tobytes()) for plane in byte_planes]

    columns = {
        "ids": [[*map(encode_column, ids)]],
        "counts": [[*map(encode_column, counts)]],
    }
    return pa.record_batch({"target": pa.array([target], pa.int32()), **columns})


def _merge_shuffle_blocks(batches: Batches) -> Iterator[Tally]:
    """Decode a partition's blocks and yield their merged counts, or nothing if it is empty."""
    decompress = zstandard.ZstdDecompressor().decompress

    def decode_column(byte_planes: list[bytes]) -> np.ndarray:
        stacked = np.column_stack(
            [np.frombuffer(decompress(p), np.uint8) for p in byte_planes]
        )
        return stacked.view(f"u{len(byte_planes)}").ravel()

    ids, counts = [], []
    for block in (block for batch in batches for block in batch.to_pylist()):
        deltas, *other_ids = map(decode_column, block["ids"])
        ids.append([narrowed(deltas.cumsum(dtype=np.uint64)), *other_ids])
        counts.append([*map(decode_column, block["counts"])])
    if ids:
        ids, counts = (
            [*map(np.concatenate, zip(*parts, strict=True))] for parts in (ids, counts)
        )
        yield Tally.of(ids, counts)
