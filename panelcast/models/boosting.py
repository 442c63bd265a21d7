"""Gradient boosting for large datasets, using blocks of rows binned to one byte per feature.

``GBTClassifier`` keeps several objects per row and scans them all at each level of each tree. Here
each level is one Spark job that aggregates histograms over cached blocks for only the smaller child
of each split; the sibling's histogram is derived by subtraction. The trees match MLlib's up to
floating-point error, and the result is a standard MLlib model. Lost partitions are recomputed from
the checkpointed shards.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.sql import SparkSession

from panelcast.columns import LABEL
from panelcast.models import tree_draws
from panelcast.models.histograms import Block, Branch, Level, Split, Tree, histograms
from panelcast.models.inputs import X_CAT, X_RAW, TrainingSet
from panelcast.models.packing import (
    NO_SPLIT,
    to_mllib_model,
    bins_and_labels,
    coalesce_batches,
)
from panelcast.shipping import ship_package
from panelcast.workers import settle_worker

_BLOCK_ROWS = 50_000

# Target rows per task and minimum number of tasks when coalescing shards.
_TASK_ROWS = 1_500_000
_MIN_TASKS = 8

# Maximum number of task results merged at one node of the tree reduction.
_FAN_IN = 64

# Updated margins are cached every _TREES_PER_CACHE trees. Every _TREES_PER_PACKING trees, rows are
# repacked with the subsample masks of the upcoming trees, which also keeps the lineage short.
_TREES_PER_CACHE = 5
_TREES_PER_PACKING = 50


def packed_bytes_per_row(n_inputs: int) -> int:
    """Estimate cached bytes per row: bins, label, margin and masks, doubled for cache refreshes."""
    return 2 * (n_inputs + 16)


@dataclass(frozen=True)
class PackedBoosting:
    """Train boosted trees with the params of ``estimator`` and ``weights`` for classes 0 and 1."""

    estimator: GBTClassifier
    training: TrainingSet
    n_rows: int
    weights: tuple[float, float]

    def fit(self) -> GBTClassificationModel:
        ship_package(self._spark)
        trees: list[Tree] = []
        rounds = range(self.estimator.getMaxIter())
        for start in rounds[::_TREES_PER_PACKING]:
            trees += self._further_trees(
                trees, rounds[start : start + _TREES_PER_PACKING]
            )
        return self._as_model(trees)

    @property
    def _spark(self) -> SparkSession:
        return self.training.rows.sparkSession

    @cached_property
    def _thresholds(self) -> list[np.ndarray]:
        max_bins = self.estimator.getMaxBins()
        seed = self.estimator.getSeed()
        return tree_draws.compute_bin_thresholds(
            self.training, self.weights, max_bins, seed
        )

    @cached_property
    def _n_bins(self) -> list[int]:
        return [
            *(len(edges) + 1 for edges in self._thresholds),
            *self.training.cardinalities,
        ]

    def _further_trees(self, prior_trees: Sequence[Tree], rounds: range) -> list[Tree]:
        cached = [
            self._packed(tuple(prior_trees), rounds).persist(
                StorageLevel.MEMORY_AND_DISK_DESER
            )
        ]
        trees, pending = [], ()
        try:
            for number in rounds:
                if len(pending) == _TREES_PER_CACHE:
                    updated = cached[-1].map(
                        lambda block, added=pending: block.after(added)
                    )
                    cached.append(updated.persist(StorageLevel.MEMORY_AND_DISK_DESER))
                    pending = ()
                trees.append(self._grow(cached[-1], pending, number))
                pending += (trees[-1],)
                if len(cached) > 1:
                    cached.pop(0).unpersist()
        finally:
            for blocks in cached:
                blocks.unpersist()
        return trees

    def _packed(self, prior_trees: Sequence[Tree], rounds: range) -> RDD[Block]:
        """Pack rows into blocks with margins from prior trees and sample masks for ``rounds``."""
        thresholds = self._thresholds
        n_categorical = len(self.training.cardinalities)
        fraction = self.estimator.getSubsamplingRate()
        block_rows = _BLOCK_ROWS
        sampled_rounds = rounds if fraction < 1 else range(0)

        def pack_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in coalesce_batches(batches, block_rows):
                block = _bin_batch(
                    batch, thresholds, n_categorical, len(sampled_rounds)
                )
                block = block._replace(margins=block.after(prior_trees).margins)
                yield pa.record_batch({"block": [pickle.dumps(block)]})

        bitmask = tree_draws.subsample_bitmask(
            sampled_rounds, fraction, self.estimator.getSeed()
        )
        df = self.training.rows.select(X_RAW, X_CAT, LABEL, bitmask.alias("drawn"))
        n_tasks = max(_MIN_TASKS, math.ceil(self.n_rows / _TASK_ROWS))
        packed = df.mapInArrow(pack_partition, "block binary").rdd.coalesce(n_tasks)
        return packed.map(lambda row: pickle.loads(row.block))

    def _grow(self, blocks: RDD[Block], pending: Sequence[Tree], number: int) -> Tree:
        """Grow one tree, level by level."""
        estimator, is_first = self.estimator, number == 0
        tree = Tree(1.0 if is_first else estimator.getStepSize(), [Branch(0, 0.0, 0.0)])
        n_features = len(self._n_bins)
        seed = estimator.getSeed() + number
        subset_size = math.ceil(
            float(estimator.getFeatureSubsetStrategy()) * n_features
        )
        subsets = tree_draws.sample_feature_subsets(
            self._spark, n_features, subset_size, seed
        )

        hists = self._histograms(blocks, Level(tree, [0], pending, is_first))
        nodes, frontier = tree.nodes, [0]
        nodes[0] = self._leaf(hists[0][: self._n_bins[0]].sum(axis=0))
        for remaining_depth in reversed(range(estimator.getMaxDepth())):
            children, split_nodes = [], []
            for index in frontier:
                if best := self._best_split(hists[index], next(subsets)):
                    split, child_stats = best
                    child_ids = [len(nodes), len(nodes) + 1]
                    nodes[index] = nodes[index]._replace(split=split, left=child_ids[0])
                    nodes.extend(map(self._leaf, child_stats))
                    split_nodes.append(
                        (index, *sorted(child_ids, key=lambda i: nodes[i].n_rows))
                    )
                    # The first tree fits the labels directly, so pure nodes need no further split.
                    splittable = [
                        not is_first or stats[:2].all() for stats in child_stats
                    ]
                    children += [
                        i for i, can_split in zip(child_ids, splittable) if can_split
                    ]
            if not (remaining_depth and children):
                break
            smaller_ids = [smaller for _, smaller, _ in split_nodes]
            frontier = children[::-1]
            hists |= self._histograms(
                blocks, Level(tree, smaller_ids, pending, is_first)
            )
            for parent, smaller, larger in split_nodes:
                sibling_hist = hists.pop(parent) - hists[smaller]
                # Zero out empty bins, where rounding error could leave a nonzero residual.
                hists[larger] = sibling_hist * sibling_hist[:, :2].any(
                    axis=1, keepdims=True
                )
        return tree

    def _histograms(self, blocks: RDD[Block], level: Level) -> dict[int, np.ndarray]:
        """Aggregate class counts and weighted residual sums for each requested leaf and bin."""
        n_bins = self._n_bins
        weights = self.weights
        count_type = np.min_scalar_type(self.n_rows)

        def aggregate(
            partition: Iterable[Block],
        ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
            settle_worker()
            counts, sums = histograms(level, n_bins, partition)
            yield counts.astype(count_type), weights[0] * sums[:, 0] + weights[
                1
            ] * sums[:, 1]

        depth = max(1, math.ceil(math.log(self.n_rows / _TASK_ROWS, _FAN_IN)))
        totals = blocks.mapPartitions(aggregate).treeReduce(
            lambda a, b: [*map(np.add, a, b)], depth
        )
        return {
            index: np.vstack(parts).T for index, *parts in zip(level.wanted, *totals)
        }

    def _leaf(self, totals: np.ndarray) -> Branch:
        weight = float(self._weight(totals))
        return Branch(
            int(totals[:2].sum()), weight, float(totals[2]) / weight if weight else 0.0
        )

    def _weight(self, totals: np.ndarray) -> np.ndarray:
        return self.weights[0] * totals[..., 0] + self.weights[1] * totals[..., 1]

    @np.errstate(divide="ignore", invalid="ignore")
    def _best_split(
        self, hist: np.ndarray, features: Sequence[int]
    ) -> tuple[Split, np.ndarray] | None:
        """Return the first split with maximum variance reduction and its child stats, if any."""
        feature_hists = np.split(hist, np.cumsum(self._n_bins))
        best = None
        best_gain = 0.0
        for feature in (i for i in features if self._n_bins[i] > 1):
            bins, order = feature_hists[feature], None
            if feature >= self.training.n_numeric:
                # Sort categories by mean residual. Empty categories have a NaN mean and sort last.
                order = np.argsort(bins[:, 2] / self._weight(bins), kind="stable")
                bins = bins[order]
            cumulative = bins.cumsum(axis=0)
            child_stats = np.stack([cumulative[:-1], cumulative[-1] - cumulative[:-1]])
            weights = self._weight(child_stats)
            left_mean, right_mean = child_stats[..., 2] / weights
            gains = (
                weights.prod(axis=0)
                * ((left_mean - right_mean) / weights.sum(axis=0)) ** 2
            )
            gains[
                child_stats[..., :2].sum(axis=2).min(axis=0) < self._min_leaf_rows
            ] = 0
            if gains[split_bin := int(gains.argmax())] > best_gain:
                best_gain = float(gains[split_bin])
                left_bins = split_bin
                if order is not None:
                    left_bins = order.argsort() <= split_bin
                best = Split(best_gain, feature, left_bins), child_stats[:, split_bin]
        return best

    @cached_property
    def _min_leaf_rows(self) -> int:
        return self.estimator.getMinInstancesPerNode()

    def _as_model(self, trees: Sequence[Tree]) -> GBTClassificationModel:
        nodes = [
            [self._node_row(*item) for item in enumerate(tree.nodes)] for tree in trees
        ]
        tree_weights = [tree.rate for tree in trees]
        return to_mllib_model(
            self._spark, self.estimator, len(self._n_bins), nodes, tree_weights
        )

    def _node_row(self, index: int, node: Branch) -> tuple:
        """Serialize a node in MLlib's format. Variance is NaN because scoring does not use it."""
        moments = [node.weight, node.weight * node.mean, math.nan]
        node_fields = (index, node.mean, math.nan, moments, node.n_rows)
        if node.split is None:
            return *node_fields, *NO_SPLIT
        gain, feature, left_bins = node.split
        if isinstance(left_bins, int):
            split_fields = [float(self._thresholds[feature][left_bins])], -1
        else:
            split_fields = np.flatnonzero(left_bins).astype(float).tolist(), len(
                left_bins
            )
        return *node_fields, gain, node.left, node.left + 1, (feature, *split_fields)


def _bin_batch(
    batch: pa.RecordBatch,
    thresholds: Sequence[np.ndarray],
    n_categorical: int,
    n_masks: int,
) -> Block:
    (bins, labels), bitmasks = (
        bins_and_labels(batch, thresholds, n_categorical),
        batch["drawn"].to_numpy(),
    )
    sample_masks = np.array(
        [np.packbits(bitmasks & (1 << bit) != 0) for bit in range(n_masks)]
    )
    return Block(bins, labels, np.zeros(len(labels)), sample_masks)
