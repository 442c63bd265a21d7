"""Seeded sampling for tree training: bin thresholds, rows per tree and features per node.

The results match MLlib's for the same seed, so a model does not depend on whether its rows were
packed.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator, Sequence

import numpy as np
from pyspark import RDD
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from panelcast.columns import LABEL
from panelcast.functions.expressions import double_sql
from panelcast.models.inputs import X_RAW, TrainingSet
from panelcast.models.network import as_matrix

# Thresholds are computed from a sample of this many rows, or max_bins squared if that is larger.
_SAMPLE_ROWS = 10_000

_RNG_CLASS = "org.apache.spark.util.random.XORShiftRandom"
_SAMPLER_CLASS = "org.apache.spark.ml.tree.impl.BaggedPoint"


def compute_bin_thresholds(
    training: TrainingSet, weights: Sequence[float], max_bins: int, seed: int
) -> list[np.ndarray]:
    """Compute thresholds that split each numeric feature into bins of roughly equal weight."""
    df = training.rows.select(X_RAW, LABEL)
    spark = training.rows.sparkSession
    n_rows, n_positive = df.agg(F.count("*"), F.count_if(F.col(LABEL) == 1)).first()
    fraction = min(1.0, max(max_bins**2, _SAMPLE_ROWS) / n_rows)
    sample_rdd = df._jdf.javaRDD().sample(
        False, fraction, _create_jvm_rng(spark, seed).nextInt()
    )
    sample_df = DataFrame(
        spark._jsparkSession.createDataFrame(sample_rdd, df._jdf.schema()), spark
    )
    numeric, labels = (
        column.combine_chunks() for column in sample_df.toArrow().columns
    )

    row_weights = np.where(labels.to_numpy() == 1, weights[1], weights[0])
    expected_weight = fraction * (
        weights[0] * (n_rows - n_positive) + weights[1] * n_positive
    )
    columns = as_matrix(numeric, training.n_numeric).T
    return [
        _find_cut_points(column, row_weights, expected_weight, max_bins)
        for column in columns
    ]


def _find_cut_points(
    column: np.ndarray, weights: np.ndarray, expected_weight: float, max_bins: int
) -> np.ndarray:
    """Select cut points from the midpoints between distinct sampled values.

    The value zero gets whatever part of ``expected_weight`` the non-zero values do not account for.
    """
    column, weights = column[column != 0], weights[column != 0]
    if (
        zero_weight := expected_weight - weights.sum()
    ) > 100 * sys.float_info.epsilon * len(column):
        column = np.append(column, 0.0)
        weights = np.append(weights, zero_weight)
    values, value_indices = np.unique(column, return_inverse=True)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(values) <= max_bins:
        return midpoints

    cum_weights = np.bincount(value_indices, weights).cumsum().tolist()
    cut_points = []
    target = stride = expected_weight / max_bins
    for midpoint, cum_weight, next_cum_weight in zip(
        midpoints, cum_weights, cum_weights[1:]
    ):
        if abs(cum_weight - target) < abs(next_cum_weight - target):
            cut_points.append(midpoint)
            target += stride
    return np.array(cut_points)


def subsample_bitmask(rounds: range, fraction: float, seed: int) -> Column:
    """Return a bitmask of the rounds that sample each row, lowest bit first (at most 63 rounds)."""
    bits = [
        f"if(rand({seed + round_index + 1}) < {double_sql(fraction)}, {1 << bit_index}L, 0L)"
        for bit_index, round_index in enumerate(rounds)
    ]
    return F.expr(" | ".join(bits) or "0L")


def bootstrap_counts(df: DataFrame, n_trees: int, seed: int) -> RDD[np.ndarray]:
    """Return a matrix of bootstrap sample counts per partition, indexed by row position and tree.

    MLlib's sampler produces one stream of counts per partition, fetched here in a few large chunks.
    """
    spark = df.sparkSession
    n_partitions = df.rdd.getNumPartitions()
    max_rows = df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    sampler = getattr(spark._jvm, _SAMPLER_CLASS)
    dummy_rdd = spark.sparkContext._jsc.sc().range(
        0, n_partitions * n_trees, 1, n_partitions
    )
    default_weight_fn = getattr(sampler, "convertToBaggedRDD$default$5")()
    bagged_rdd = sampler.convertToBaggedRDD(
        dummy_rdd, 1.0, max_rows, True, default_weight_fn, seed
    )
    encoder = spark._jvm.org.apache.spark.sql.Encoders.javaSerialization(
        sampler._java_lang_class
    )
    chunks_df = DataFrame(
        spark._jsparkSession.createDataset(bagged_rdd, encoder).toDF(), spark
    )

    def decode_counts(chunk: Row) -> np.ndarray:
        # Java serialisation writes an array's values after its class descriptor and its length.
        header = b"xp" + max_rows.to_bytes(4)
        start = chunk.value.rindex(header) + len(header)
        return np.frombuffer(chunk.value, ">i4", max_rows, start).astype(np.uint8)

    def build_count_matrix(chunks: Iterator[Row]) -> Iterator[np.ndarray]:
        yield np.concatenate([*map(decode_counts, chunks)]).reshape(max_rows, n_trees)

    return chunks_df.rdd.mapPartitions(build_count_matrix)


def tree_growth_order(spark: SparkSession, tree_ids: Sequence[int]) -> list[int]:
    """Return the tree IDs in the order MLlib grows them, which is Scala map iteration order."""
    keys = spark._jvm.PythonUtils.toScalaMap(dict.fromkeys(tree_ids, 0)).keysIterator()
    return [int(tree_id) for tree_id in keys.mkString(" ").split()]


def sample_feature_subsets(
    spark: SparkSession, n_features: int, subset_size: int, seed: int
) -> Iterator[list[int]]:
    """Yield a reservoir sample of candidate feature indices for each successive node."""
    next_seed = spark._jvm.java.util.Random(seed).nextLong
    hash_seed = getattr(getattr(spark._jvm, f"{_RNG_CLASS}$"), "MODULE$").hashSeed
    while True:
        reservoir = list(range(subset_size))
        uniforms = (
            _xorshift_doubles(hash_seed(next_seed()))
            if subset_size < n_features
            else ()
        )
        for index, uniform in zip(range(subset_size, n_features), uniforms):
            if (slot := int(uniform * (index + 1))) < subset_size:
                reservoir[slot] = index
        yield reservoir


def _xorshift_doubles(state: int) -> Iterator[float]:
    """Reproduce the doubles of ``_create_jvm_rng`` from ``state`` without a JVM call per value."""
    state %= 2**64
    while True:
        mantissa = 0
        for n_bits in (26, 27):
            state ^= (state << 21) % 2**64
            state ^= state >> 35
            state ^= (state << 4) % 2**64
            mantissa = (mantissa << n_bits) + state % 2**n_bits
        yield mantissa / 2**53


def _create_jvm_rng(spark: SparkSession, seed: int):
    """Create the RNG that Spark's ``rand`` uses, for sampling outside a query."""
    return getattr(spark._jvm, _RNG_CLASS)(seed)
