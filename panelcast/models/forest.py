"""Random forests for large datasets, with rows packed into one byte per feature and per tree.

``RandomForestClassifier`` traverses every tree for every row object at each level. Here each level
is one Spark job: each shard builds histograms from its cached blocks, a shuffle reduces them by
tree, and only the best splits are collected. Sampling and aggregation match MLlib's, so the trees
are identical.
"""

from __future__ import annotations

import math
import pickle
import sys
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import Row

from panelcast.columns import LABEL
from panelcast.models import tree_draws
from panelcast.models.inputs import X_CAT, X_RAW, TrainingSet
from panelcast.models.packing import (
    NO_SPLIT,
    to_mllib_model,
    bins_and_labels,
    coalesce_batches,
    take_unchecked,
)
from panelcast.shipping import ship_package

# Sized so that a block's working arrays fit in one core's CPU cache.
_BLOCK_ROWS = 20_000


class _Block(NamedTuple):
    """Row-major ``bins``, labels, and bootstrap counts (``copies``) indexed by tree and row."""

    bins: np.ndarray
    labels: np.ndarray
    copies: np.ndarray


class _Level(NamedTuple):
    """The best split for each node at one tree level. Nodes with no gain remain leaves.

    ``sides`` holds the per-class weights of both children. ``onward`` holds their 1-based positions
    in the next level, counted from the last child, or 0 for a terminal child.
    """

    gains: np.ndarray
    features: np.ndarray
    left_bins: np.ndarray
    sides: np.ndarray
    onward: np.ndarray


class _GrowingTree(NamedTuple):
    """A tree's completed levels and the candidate features for each node of the next level."""

    levels: Sequence[_Level]
    tried: np.ndarray

    def histograms(
        self, blocks: Sequence[_Block], n_bins: int, weights: np.ndarray
    ) -> np.ndarray:
        """Sum the weights of sampled rows by node, candidate feature, bin and class."""

        def repeat_per_bin(features: np.ndarray) -> np.ndarray:
            return np.append(0, features).repeat(n_bins)

        transitions = []
        for level in self.levels:
            positions = np.where(
                level.left_bins, level.onward[:, :1], level.onward[:, 1:]
            )
            transitions.append(
                (
                    repeat_per_bin(level.features),
                    n_bins * np.append([0] * n_bins, positions),
                )
            )
        candidates = [repeat_per_bin(features) for features in self.tried.T]
        hists = np.zeros((len(candidates), 2 * len(candidates[0])))
        for bins, labels, sample_counts in blocks:
            row_indices = np.flatnonzero(sample_counts > 0)
            classes = take_unchecked(labels, row_indices).astype(np.intp)
            row_weights = take_unchecked(sample_counts, row_indices) * take_unchecked(
                weights, classes
            )
            flat_bins = bins.ravel()
            row_offsets = row_indices * bins.shape[1]
            node_offsets = np.full(len(row_indices), n_bins)
            for features, child_offsets in transitions:
                node_offsets = take_unchecked(
                    child_offsets,
                    node_offsets
                    + take_unchecked(
                        flat_bins, row_offsets + take_unchecked(features, node_offsets)
                    ),
                )
            hist_offsets = node_offsets + classes * len(candidates[0])
            for features, hist in zip(candidates, hists):
                np.add.at(
                    hist,
                    hist_offsets
                    + take_unchecked(
                        flat_bins, row_offsets + take_unchecked(features, node_offsets)
                    ),
                    row_weights,
                )
        return hists.reshape(len(candidates), 2, -1, n_bins)[:, :, 1:].transpose(
            2, 0, 3, 1
        )


class _SplitCriterion(NamedTuple):
    """The constraints and impurity measure used to evaluate candidate splits."""

    name: str
    min_leaf_rows: int
    n_numeric: int
    weights: np.ndarray

    def n_rows(self, totals: np.ndarray) -> np.ndarray:
        return np.rint(
            totals[..., 0] / self.weights[0] + totals[..., 1] / self.weights[1]
        )

    @np.errstate(divide="ignore", invalid="ignore")
    def impurity(self, totals: np.ndarray) -> np.ndarray:
        probs = totals / (totals[..., :1] + totals[..., 1:])
        if self.name == "gini":
            return np.nan_to_num(1 - probs[..., 0] ** 2 - probs[..., 1] ** 2)
        entropy_terms = np.nan_to_num(probs * (np.log(probs) / math.log(2)))
        return -entropy_terms[..., 0] - entropy_terms[..., 1]

    @np.errstate(invalid="ignore")
    def best_splits(self, tree: _GrowingTree, hist: np.ndarray) -> _Level:
        """Return the first split with maximum impurity reduction for each node."""
        n_nodes, _, n_bins, _ = hist.shape
        # Sort categories by class 1 weight, with empty categories last.
        sort_keys = np.where(hist.any(axis=3), hist[..., 1], np.inf)
        sort_keys[tree.tried < self.n_numeric] = 0
        order = sort_keys.argsort(axis=2, kind="stable")
        left = np.take_along_axis(hist, order[..., np.newaxis], axis=2).cumsum(axis=2)
        child_stats = np.stack([left, left[:, :, -1:] - left], axis=3).reshape(
            n_nodes, -1, 2, 2
        )

        totals = child_stats[:, 0].sum(axis=1)
        if tree.levels:
            totals = tree.levels[-1].sides[tree.levels[-1].onward > 0][::-1]
        weights = child_stats[..., 0] + child_stats[..., 1]
        impurities = self.impurity(child_stats)
        weighted_impurities = (
            weights / (weights[..., :1] + weights[..., 1:]) * impurities
        )
        gains = (
            self.impurity(totals)[:, np.newaxis]
            - weighted_impurities[..., 0]
            - weighted_impurities[..., 1]
        )
        gains[(self.n_rows(child_stats) < self.min_leaf_rows).any(axis=2)] = 0

        nodes = np.arange(n_nodes)
        best = gains.argmax(axis=1)
        candidate_indices, split_bins = np.divmod(best, n_bins)
        left_bins = (
            order[nodes, candidate_indices].argsort(axis=1) <= split_bins[:, np.newaxis]
        )
        gains = gains[nodes, best]
        splittable = (gains[:, np.newaxis] > 0) & (
            impurities[nodes, best] >= sys.float_info.epsilon
        )
        child_positions = splittable * (
            splittable.sum() + 1 - splittable.cumsum().reshape(-1, 2)
        )
        return _Level(
            gains,
            tree.tried[nodes, candidate_indices],
            left_bins,
            child_stats[nodes, best],
            child_positions,
        )


@dataclass(frozen=True)
class PackedForest:
    """Train a forest with the params of ``estimator`` and ``weights`` for classes 0 and 1."""

    estimator: RandomForestClassifier
    training: TrainingSet
    weights: tuple[float, float]

    @property
    def bytes_per_row(self) -> int:
        """Cached bytes per row for the bins, label and bootstrap counts."""
        return self._n_inputs + 1 + self.estimator.getNumTrees()

    @property
    def has_small_levels(self) -> bool:
        """Whether the histograms of a full level fit within MLlib's per-task memory limit."""
        estimator = self.estimator
        n_nodes = estimator.getNumTrees() * (2 ** estimator.getMaxDepth() // 2)
        n_bytes = 16 * n_nodes * self._n_tried * estimator.getMaxBins()
        return 0 < n_bytes <= estimator.getMaxMemoryInMB() * 2**20

    def fit(self) -> RandomForestClassificationModel:
        spark = self.training.rows.sparkSession
        ship_package(spark)
        seed = self.estimator.getSeed()
        shards = self._packed()
        subsets = tree_draws.sample_feature_subsets(
            spark, self._n_inputs, self._n_tried, seed
        )
        trees: list[list[_Level]] = [[] for _ in range(self.estimator.getNumTrees())]
        frontier_sizes = [1] * len(trees)
        tree_order = list(range(len(trees)))
        shards.persist(StorageLevel.MEMORY_AND_DISK_DESER)
        try:
            for depth in range(self.estimator.getMaxDepth()):
                # Assign feature subsets to nodes in reverse creation order.
                active_trees = {}
                for tree_id in reversed(tree_order):
                    candidates = np.array(
                        list(islice(subsets, frontier_sizes[tree_id]))
                    )
                    active_trees[tree_id] = _GrowingTree(
                        tuple(trees[tree_id]), candidates
                    )
                for tree_id, level in self._next_levels(shards, active_trees):
                    trees[tree_id].append(level)
                    frontier_sizes[tree_id] = int(level.onward.max())
                if not any(frontier_sizes):
                    break
                tree_order = tree_draws.tree_growth_order(
                    spark, np.flatnonzero(frontier_sizes).tolist()
                )
        finally:
            shards.unpersist()
        nodes = [self._node_rows(levels) for levels in trees]
        return to_mllib_model(
            spark, self.estimator, self._n_inputs, nodes, [1.0] * len(trees)
        )

    @property
    def _n_inputs(self) -> int:
        return self.training.n_numeric + len(self.training.cardinalities)

    @property
    def _n_tried(self) -> int:
        is_single_tree = self.estimator.getNumTrees() == 1
        return (
            self._n_inputs if is_single_tree else math.ceil(math.sqrt(self._n_inputs))
        )

    @cached_property
    def _thresholds(self) -> list[np.ndarray]:
        max_bins = self.estimator.getMaxBins()
        seed = self.estimator.getSeed()
        return tree_draws.compute_bin_thresholds(
            self.training, self.weights, max_bins, seed
        )

    @cached_property
    def _criterion(self) -> _SplitCriterion:
        name = self.estimator.getImpurity().lower()
        n_rows = self.estimator.getMinInstancesPerNode()
        if name not in self.estimator.supportedImpurities or n_rows < 1:
            raise ValueError(f"No forest splits by {name} into leaves of {n_rows} rows")
        return _SplitCriterion(
            name, n_rows, self.training.n_numeric, np.array(self.weights)
        )

    def _packed(self) -> RDD[list[_Block]]:
        """Pack each shard into a list of binned blocks with bootstrap counts."""
        thresholds = self._thresholds
        n_categorical = len(self.training.cardinalities)
        block_rows = _BLOCK_ROWS

        def pack_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            blocks = coalesce_batches(batches, block_rows)
            binned = [
                bins_and_labels(batch, thresholds, n_categorical) for batch in blocks
            ]
            yield pa.record_batch({"blocks": [pickle.dumps(binned)]})

        def attach_counts(partition: tuple[list[Row], np.ndarray]) -> list[_Block]:
            (packed, counts), blocks = partition, []
            for bins, labels in (
                block for row in packed for block in pickle.loads(row.blocks)
            ):
                block_counts, counts = np.split(counts, [len(labels)])
                blocks.append(_Block(bins.T.copy(), labels, block_counts.T.copy()))
            return blocks

        df = self.training.rows.select(X_RAW, X_CAT, LABEL)
        seed = self.estimator.getSeed()
        counts_rdd = tree_draws.bootstrap_counts(df, self.estimator.getNumTrees(), seed)
        return (
            df.mapInArrow(pack_partition, "blocks binary")
            .rdd.glom()
            .zip(counts_rdd)
            .map(attach_counts)
        )

    def _next_levels(
        self, shards: RDD[list[_Block]], active_trees: Mapping[int, _GrowingTree]
    ) -> list[tuple[int, _Level]]:
        """Compute the next level of splits for each active tree."""
        criterion = self._criterion
        n_bins = self.estimator.getMaxBins()

        def build_hists(blocks: list[_Block]) -> Iterator[tuple[int, np.ndarray]]:
            for tree_id, tree in active_trees.items():
                tree_blocks = [
                    block._replace(copies=block.copies[tree_id]) for block in blocks
                ]
                yield tree_id, tree.histograms(tree_blocks, n_bins, criterion.weights)

        def find_splits(keyed_hist: tuple[int, np.ndarray]) -> tuple[int, _Level]:
            tree_id, hist = keyed_hist
            return tree_id, criterion.best_splits(active_trees[tree_id], hist)

        n_tasks = min(shards.getNumPartitions(), len(active_trees))
        return (
            shards.flatMap(build_hists)
            .reduceByKey(np.add, n_tasks)
            .map(find_splits)
            .collect()
        )

    def _node_rows(self, levels: Sequence[_Level]) -> list[tuple]:
        """Serialize a tree in MLlib's format, pruning sibling leaves with the same prediction."""
        rows: list[tuple] = []
        criterion = self._criterion
        level_metrics = [
            (criterion.impurity(level.sides), criterion.n_rows(level.sides))
            for level in levels
        ]

        def add_node(
            depth: int,
            position: int,
            totals: np.ndarray,
            impurity: float,
            n_rows: float,
        ) -> int:
            index = len(rows)
            node_fields = (
                index,
                float(totals.argmax()),
                float(impurity),
                totals.tolist(),
                int(n_rows),
            )
            rows.append((*node_fields, *NO_SPLIT))
            if (
                not position
                or depth == len(levels)
                or levels[depth].gains[position - 1] <= 0
            ):
                return index
            gain, feature, left_bins, child_stats, child_positions, *child_metrics = (
                field[position - 1] for field in (*levels[depth], *level_metrics[depth])
            )
            left, right = (
                add_node(depth + 1, *child)
                for child in zip(child_positions, child_stats, *child_metrics)
            )
            if (
                len(rows) == index + 3
                and child_stats[0].argmax() == child_stats[1].argmax()
            ):
                del rows[left:]
            else:
                rows[index] = (
                    *node_fields,
                    float(gain),
                    left,
                    right,
                    self._rule(int(feature), left_bins),
                )
            return index

        root_stats = levels[0].sides[0].sum(axis=0)
        add_node(
            0,
            1,
            root_stats,
            criterion.impurity(root_stats),
            criterion.n_rows(root_stats),
        )
        return rows

    def _rule(
        self, feature: int, left_bins: np.ndarray
    ) -> tuple[int, list[float], int]:
        bins = np.flatnonzero(left_bins)
        n_numeric = self.training.n_numeric
        if feature < n_numeric:
            return feature, [float(self._thresholds[feature][bins[-1]])], -1
        cardinality = self.training.cardinalities[feature - n_numeric]
        return feature, bins.astype(float).tolist(), cardinality
