"""Near-duplicate detection using SimHash fingerprints and deletion-variant signatures.

Fingerprints within Hamming distance ``d`` differ by at most one bit in one of ``d // 2 + 1``
segments. Each segment is therefore indexed under every variant in which one bit is a wildcard.
An equi-join on the variants finds all candidates, which are then verified on full fingerprints.

Fingerprints are deduplicated before the join. Those sharing a segment are grouped into buckets of
bounded size (cells), and each bucket pair emits only enough edges to preserve connectivity.
"""

from __future__ import annotations

from functools import partial
from itertools import islice, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.functions.expressions import to_agg_columns, as_column
from panelcast.llm.components import connected_components, min_reachable_nodes
from panelcast.llm.tasks import (
    DOC_ID,
    TEXT,
    Batches,
    map_batches,
    apply_text_udf,
    sanitize_text,
)
from panelcast.operators.lookup import LookupTable
from panelcast.sources.scratch import materialize

BITS = 64
HASH_SEED = 42

_SHINGLE_BATCH_SIZE = 1 << 15


def simhash(text: str = TEXT, shingle_words: int = 4) -> Column:
    """Compute the 64-bit SimHash fingerprint of the full text as a signed long.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Shingles are n-grams
    of whitespace-separated words, ASCII-lowercased and joined by spaces; duplicates are counted.
    Text shorter than ``shingle_words`` is one shingle, and null or blank text has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("A shingle has at least one word")

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.large_binary()).to_pylist()
        return pa.array(
            [_fingerprint(text, shingle_words) for text in encoded], pa.int64()
        )

    return apply_text_udf(compute_fingerprints, "long", text)


def near_duplicate_groups(
    docs: DataFrame,
    *,
    doc_id: str = DOC_ID,
    text: str = TEXT,
    shingle_words: int = 4,
    max_distance: int = 4,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each input row.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits.
    ``component_id`` is the smallest id in the row's connected component, and is null only if all
    ids in the component are null. Null and blank texts form one group. Other columns are not read.
    """
    df = docs.select(as_column(doc_id), simhash(text, shingle_words)).toDF(
        DOC_ID, "fingerprint"
    )
    return with_group_minimum(materialize(df), DOC_ID, "component_id", max_distance)


def drop_near_duplicates(
    docs: DataFrame,
    *,
    doc_id: str = DOC_ID,
    text: str = TEXT,
    shingle_words: int = 4,
    max_distance: int = 4,
) -> DataFrame:
    """Keep one row per group found by ``near_duplicate_groups``, preserving all columns.

    The row with the smallest id is kept, with null ids sorted last. If several rows in the group
    share that id, exactly one is kept.
    """
    row_key = [
        as_column(doc_id),
        F.xxhash64(sanitize_text(text), F.isnull(as_column(text))),
    ]
    member = F.struct(
        row_key[0].isNull(), row_key[0].alias("id"), row_key[1].alias("content")
    )
    df = docs.select(member, simhash(text, shingle_words)).toDF("member", "fingerprint")
    grouped = with_group_minimum(materialize(df), "member", "keeper", max_distance)
    is_canonical = F.expr("member <=> keeper").alias("stays")
    duplicates = grouped.groupBy("member.id", "member.content", is_canonical).count()
    duplicates = LookupTable.store(
        duplicates.filter("NOT stays OR count > 1"), ["id", "content"]
    )
    unique_docs = duplicates.attach(docs, row_key, how="left_anti")

    tied_keys = duplicates.table.filter("stays")
    if tied_keys.isEmpty():
        return unique_docs
    tied_docs = LookupTable.store(tied_keys, duplicates.keys).attach(
        docs, row_key, how="left_semi"
    )
    return unique_docs.union(tied_docs.dropDuplicates([doc_id, text]))


def with_group_minimum(
    df: DataFrame,
    value_col: str,
    output_col: str,
    max_distance: int,
    *,
    cell_size: int = 1024,
) -> DataFrame:
    """Add the minimum ``value_col`` of each row's near-duplicate group as ``output_col``.

    ``df`` must be materialized and have a ``fingerprint`` column.
    """
    min_value = F.min(value_col).alias(value_col)
    distinct = materialize(
        df.groupBy("fingerprint").agg(min_value, F.count("*").alias("n_rows"))
    )
    roots = connected_components(
        _find_near_duplicate_edges(distinct, max_distance, cell_size)
    )

    # Most rows are in singleton groups and need no entry in the lookup tables.
    duplicates = distinct.join(
        roots.table, F.col("fingerprint") == F.col("node"), "left"
    )
    duplicates = materialize(duplicates.filter("root IS NOT NULL OR n_rows > 1"))
    group_key = F.coalesce("root", "fingerprint").alias("group")
    minima = LookupTable.store(duplicates.groupBy(group_key).agg(min_value), ["group"])
    resolved = minima.attach(duplicates, [group_key], {output_col: value_col}).select(
        "fingerprint", output_col
    )
    df = LookupTable.store(resolved, ["fingerprint"]).attach(
        df, ["fingerprint"], {output_col: output_col}
    )
    return df.withColumn(output_col, F.coalesce(output_col, value_col))


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = [
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    ]
    shingles = map(b" ".join, zip(*shifted, strict=False))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def _find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, cell_size: int
) -> DataFrame:
    """Return edges ``(a, b)`` spanning each near-duplicate group of distinct fingerprints."""
    if not 0 <= max_distance < BITS:
        raise ValueError(f"The distance must lie between 0 and {BITS - 1} bits")
    buckets = materialize(
        _bucket_fingerprints(fingerprints, max(2, max_distance // 2 + 1), cell_size)
    )
    candidates = _find_candidate_bucket_pairs(buckets, max_distance)
    for side in ("left", "right"):
        members = buckets.select("shift", "cell", "members").toDF(
            "shift", side, f"{side}_members"
        )
        candidates = candidates.join(members, ["shift", side])
    verify = partial(_verify_candidate_pairs, max_distance=max_distance)
    return map_batches(
        candidates.select("left_members", "right_members"), verify, "a long, b long"
    )


def _bucket_fingerprints(
    fingerprints: DataFrame, n_segments: int, cell_size: int
) -> DataFrame:
    """Group fingerprints sharing the segment at ``shift`` into buckets of up to ``cell_size``."""
    bounds = [BITS * n // n_segments for n in range(n_segments + 1)]
    segments = [
        f"named_struct('shift', {low}, 'width', {high - low}, "
        f"'value', shiftrightunsigned(fingerprint, {low}) & {2 ** (high - low) - 1}L)"
        for low, high in pairwise(bounds)
    ]
    exploded = fingerprints.selectExpr(
        "fingerprint", f"inline(array({', '.join(segments)}))"
    )
    sort_cols = ["shift", "value", "fingerprint"]
    ordered = exploded.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    numbered = ordered.selectExpr(
        "*", f"monotonically_increasing_id() div {cell_size} AS run"
    )
    return numbered.groupBy("shift", "width", "value", "run").agg(
        *to_agg_columns(
            cell="min(fingerprint)",
            set_in_all="bit_and(fingerprint)",
            set_in_any="bit_or(fingerprint)",
            members="collect_list(fingerprint)",
        )
    )


def _find_candidate_bucket_pairs(buckets: DataFrame, max_distance: int) -> DataFrame:
    """Return the unique pairs of buckets whose segments differ by at most one bit.

    Each variant joins buckets with 0 at the wildcard position to those with 1. The wildcard just
    past the segment masks no bits, so it joins buckets with equal segments. A pair is pruned if
    more than ``max_distance`` bits are set in all members of one bucket and in none of the other.
    """
    variants = buckets.selectExpr("*", "explode(sequence(0, width)) AS wildcard")
    signature = (
        "(value & ~shiftleft(1L, wildcard)) * 4096 + shift * 64 + wildcard AS signature"
    )
    columns = [signature, "cell", "set_in_all", "set_in_any"]
    left = variants.filter("getbit(value, wildcard) = 0")
    left = left.selectExpr(*columns, "shift", "wildcard = width AS is_whole").alias("l")
    right = variants.filter("getbit(value, wildcard) = 1 OR wildcard = width")
    right = right.selectExpr(*columns).alias("r")
    differing_bits = "(l.set_in_all & ~r.set_in_any) | (r.set_in_all & ~l.set_in_any)"
    dedup_condition = "NOT is_whole OR l.cell < r.cell OR l.cell = r.cell AND l.set_in_all <> l.set_in_any"
    join_condition = (
        f"l.signature = r.signature AND bit_count({differing_bits}) <= {max_distance}"
    )
    pairs = left.join(right, F.expr(f"{join_condition} AND ({dedup_condition})"))
    return pairs.select("shift", "l.cell", "r.cell").toDF("shift", "left", "right")


def _verify_candidate_pairs(batches: Batches, max_distance: int) -> Batches:
    for batch in batches:
        edges = [np.empty((2, 0), np.int64)]
        for left, right in zip(*batch.columns, strict=True):
            left = left.values.to_numpy()
            right = right.values.to_numpy()
            distances = np.bitwise_count((left[:, None] ^ right).view(np.uint64))
            left_indices, right_indices = np.nonzero(distances <= max_distance)
            if len(left_indices) <= len(left) + len(right):
                edges.append([left[left_indices], right[right_indices]])
            else:
                members = np.concatenate([left, right])
                roots = min_reachable_nodes(
                    len(members), left_indices, right_indices + len(left)
                )
                edges.append([members, members[roots]])
        a, b = np.sort(np.concatenate(edges, axis=1), axis=0)
        yield pa.record_batch({"a": a[a != b], "b": b[a != b]})
