"""Per-task histogram computation for boosted trees, operating on blocks of binned rows."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np

from panelcast.models.packing import take_unchecked

# Maximum number of cells in a joint histogram. Grouping features saves passes over the data.
_JOINT_CELLS = 1024


class Split(NamedTuple):
    """A split on one feature. ``left_bins`` is an inclusive upper bound or a boolean bin mask."""

    gain: float
    feature: int
    left_bins: int | np.ndarray

    def sends_left(self, bins: np.ndarray) -> np.ndarray:
        if isinstance(self.left_bins, int):
            return bins[self.feature] <= self.left_bins
        return take_unchecked(self.left_bins, bins[self.feature])


class Branch(NamedTuple):
    """A tree node with the mean residual of its rows. The right child's index is ``left + 1``."""

    n_rows: int
    weight: float
    mean: float
    split: Split | None = None
    left: int = -1


class Tree(NamedTuple):
    """Tree nodes, parents first, and the learning rate that scales each leaf's margin update."""

    rate: float
    nodes: list[Branch]

    def reached(self, bins: np.ndarray) -> np.ndarray:
        """Return the leaf index for each row."""
        leaf_ids = self._reached_from(0, bins)
        return leaf_ids if leaf_ids.ndim else np.full(bins.shape[1], leaf_ids)

    def _reached_from(self, index: int, bins: np.ndarray) -> np.ndarray:
        if not (node := self.nodes[index]).split:
            return np.min_scalar_type(len(self.nodes)).type(index)
        left = self._reached_from(node.left, bins)
        right = self._reached_from(node.left + 1, bins)
        # A branchless XOR select is much faster than ``np.where``.
        return ((left ^ right) * node.split.sends_left(bins).view(np.uint8)) ^ right


class Block(NamedTuple):
    """A columnar batch. ``bins`` has one array per feature, ``drawn`` one bitmask per tree."""

    bins: np.ndarray
    labels: np.ndarray
    margins: np.ndarray
    drawn: np.ndarray

    def after(self, trees: Sequence[Tree]) -> Block:
        """Return a block with ``trees`` applied to the margins and their sample masks dropped."""
        margins = self.margins
        for tree in trees:
            updates = np.array([tree.rate * node.mean for node in tree.nodes])
            margins = take_unchecked(updates, tree.reached(self.bins)) + margins
        return self._replace(margins=margins, drawn=self.drawn[len(trees) :])

    def take(self, row_indices: np.ndarray) -> Block:
        if len(row_indices) == len(self.labels):
            return self
        return Block(
            *(take_unchecked(column, row_indices) for column in self[:3]),
            self.drawn[:0],
        )


class Level(NamedTuple):
    """A histogram request for the ``wanted`` leaves, plus trees not yet applied to the margins."""

    tree: Tree
    wanted: list[int]
    pending: Sequence[Tree]
    is_first_tree: bool

    def rows_of(self, block: Block) -> tuple[Block, np.ndarray]:
        """Return sampled rows in the requested leaves, with their leaf positions in ``wanted``."""
        leaf_ids = self.tree.reached(block.bins)
        if self.wanted == [0] and not len(block.drawn):
            return block.after(self.pending), leaf_ids
        mask = np.zeros(len(leaf_ids), bool)
        for index in self.wanted:
            mask |= leaf_ids == index
        if len(block.drawn):
            mask &= np.unpackbits(
                block.drawn[len(self.pending)], count=len(leaf_ids)
            ).view(bool)
        row_indices = np.flatnonzero(mask)
        positions = np.zeros(len(self.tree.nodes), leaf_ids.dtype)
        positions[self.wanted] = range(len(self.wanted))
        return block.take(row_indices).after(self.pending), take_unchecked(
            positions, take_unchecked(leaf_ids, row_indices)
        )

    def residuals(self, block: Block) -> np.ndarray:
        """Return -1/+1 labels for the first tree, otherwise the negative log-loss gradient."""
        signs = 2 * block.labels.view(np.int8) - 1
        if self.is_first_tree:
            return signs.astype(float)
        odds = 2 * signs * block.margins
        np.exp(odds, out=odds)
        odds += 1
        return np.divide(4 * signs, odds, out=odds)


def histograms(
    level: Level, n_bins: Sequence[int], blocks: Iterable[Block]
) -> np.ndarray:
    """Compute row counts and residual sums by requested leaf, class and feature bin."""
    groups = _group_joint_inputs(n_bins)
    n_leaf_classes = 2 * len(level.wanted)
    hists = [
        np.zeros((2, n_leaf_classes, math.prod(n_bins[i] for i in group)))
        for group in groups
    ]
    for full_block in blocks:
        block, positions = level.rows_of(full_block)
        leaf_class_ids = 2 * positions + block.labels
        residuals = level.residuals(block)
        for group, (counts, sums) in zip(groups, hists):
            cell_ids = leaf_class_ids.astype(np.min_scalar_type(counts.size))
            for feature in group:
                cell_ids *= n_bins[feature]
                cell_ids += block.bins[feature]
            keys = cell_ids.astype(np.intp)
            counts += np.bincount(keys, minlength=counts.size).reshape(counts.shape)
            sums += np.bincount(keys, residuals, minlength=sums.size).reshape(
                sums.shape
            )

    marginals = []
    for group, hist in zip(groups, hists):
        for feature in group:
            joint = hist.reshape(2, n_leaf_classes, n_bins[feature], -1)
            marginals.append(joint.sum(axis=3))
            hist = joint.sum(axis=2)
    return np.concatenate(marginals, axis=2).reshape(2, len(level.wanted), 2, -1)


def _group_joint_inputs(n_bins: Sequence[int]) -> list[list[int]]:
    groups: list[list[int]] = [[]]
    for feature, size in enumerate(n_bins):
        if size * math.prod(n_bins[i] for i in groups[-1]) > _JOINT_CELLS:
            groups.append([])
        groups[-1].append(feature)
    return groups
