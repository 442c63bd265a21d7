"""A read-only map from 64-bit hashes to rows of counts, as sharded, memory-mapped sorted arrays.

The top bits of a hash select its shard and the next bits select a bucket of about a dozen entries,
so neither is stored. The following 32 bits are stored in sorted order, giving about three false
positives per billion lookups of missing hashes. Most rows of counts are duplicates, so they are
dictionary-encoded. Each entry takes six to seven bytes, and a lookup touches three pages.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from itertools import pairwise

import numpy as np
import pyarrow as pa

from panelcast.llm.arrays import (
    GOLDEN_GAMMA,
    argsort_hashes,
    mix64,
    narrowed,
    run_starts,
)
from panelcast.llm.shared_files import ArrayFolder

# Operating systems limit the number of memory mappings per process, usually to 65,530.
_MAX_OPEN_SHARDS = 8192


def row_hashes(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Hash each row of the given non-negative integer columns."""
    hashes = columns[0].astype(np.uint64)
    for column in columns[1:]:
        hashes *= GOLDEN_GAMMA
        hashes += column.astype(np.uint64, copy=False)
    return mix64(hashes)


def group_by_prefix(
    sorted_hashes: np.ndarray, n_bits: int
) -> Iterator[tuple[int, slice]]:
    """Yield each distinct prefix of ``n_bits`` bits with the slice of hashes that share it."""
    prefixes = sorted_hashes >> 1 >> (63 - n_bits)
    for start, end in pairwise([*run_starts(prefixes).tolist(), len(prefixes)]):
        yield int(prefixes[start]), slice(start, end)


@dataclass(frozen=True)
class ShardedHashTable:
    """A hash table with one file per shard. ``decode`` maps rows of counts to lookup results."""

    folder: ArrayFolder
    shard_bits: int
    decode: Callable[[np.ndarray], np.ndarray] = np.asarray
    _open: dict[int, dict[str, np.ndarray]] = field(
        default_factory=dict, init=False, repr=False
    )

    def write_shard(
        self, shard: int, hashes: np.ndarray, counts: Sequence[np.ndarray]
    ) -> None:
        """Write a shard's hashes and count columns. The hashes must be distinct and sorted."""
        bucket_bits = max(0, len(hashes).bit_length() - 4)
        buckets, remainders = self._split(hashes, bucket_bits)
        encoded = pa.array(row_hashes(counts)).dictionary_encode()
        row_numbers = encoded.indices.to_numpy()
        unique_indices = np.zeros(len(encoded.dictionary), np.int64)
        unique_indices[row_numbers] = np.arange(len(hashes))

        # Append an all-zero sentinel entry, which is returned for missing hashes.
        self.folder.write(
            f"shard-{shard}",
            buckets=narrowed(np.searchsorted(buckets, np.arange(2**bucket_bits + 1))),
            remainders=np.append(remainders, np.uint32(0)),
            row_numbers=narrowed(np.append(row_numbers, len(unique_indices))),
            rows=narrowed(
                np.column_stack(
                    [np.pad(c[unique_indices], (0, 1)) for c in counts]
                ).ravel()
            ),
            row_uses=narrowed(
                np.bincount(row_numbers, minlength=len(unique_indices) + 1)
            ),
        )

    def distinct_rows(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a shard's distinct rows and the number of hashes that map to each."""
        arrays = self._shard(shard)
        return arrays["rows"], arrays["row_uses"].astype(np.int64)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Look up the decoded row for each of one or more hashes. Misses have all-zero counts."""
        sort_order = argsort_hashes(hashes)
        sorted_hashes = hashes[sort_order]
        starts = run_starts(sorted_hashes)
        unique_hashes = sorted_hashes[starts]
        rows = [
            self._find(shard, unique_hashes[span])
            for shard, span in group_by_prefix(unique_hashes, self.shard_bits)
        ]
        inverse = np.zeros(len(hashes), np.int64)
        inverse[starts[1:]] = 1
        inverse[sort_order] = inverse.cumsum()
        return np.concatenate(rows).take(inverse, axis=0)

    def _find(self, shard: int, hashes: np.ndarray) -> np.ndarray:
        arrays = self._shard(shard)
        bucket_offsets = arrays["buckets"]
        remainders = arrays["remainders"]
        buckets, targets = self._split(
            hashes, (len(bucket_offsets) - 1).bit_length() - 1
        )
        low = bucket_offsets.take(buckets).astype(np.int64)
        high = bucket_offsets.take(buckets + 1).astype(np.int64) - 1
        positions = low.copy()
        for bit in reversed(range(int((high - low).max()).bit_length())):
            probes = np.minimum(positions + 2**bit, high)
            positions += (probes - positions) * (remainders.take(probes) <= targets)
        positions[(high < low) | (remainders.take(positions) != targets)] = -1
        return arrays["rows"].take(arrays["row_numbers"].take(positions), axis=0)

    def _split(
        self, hashes: np.ndarray, bucket_bits: int
    ) -> tuple[np.ndarray, np.ndarray]:
        fingerprints = hashes << self.shard_bits >> (32 - bucket_bits)
        return (fingerprints >> 32).view(np.int64), fingerprints.astype(np.uint32)

    def _shard(self, shard: int) -> dict[str, np.ndarray]:
        if shard not in self._open:
            if len(self._open) >= _MAX_OPEN_SHARDS:
                self._open.popitem()
            arrays = self.folder.read(f"shard-{shard}")
            arrays["rows"] = self.decode(
                arrays["rows"].reshape(len(arrays["row_uses"]), -1)
            )
            self._open[shard] = arrays
        return self._open[shard]
