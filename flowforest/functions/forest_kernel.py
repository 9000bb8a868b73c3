"""Vectorised evaluation of a random forest held as flat NumPy arrays.

A forest is a set of trees stored node by node: feature index (-1 at a
leaf), threshold, left and right child, and the class weights reaching each
node. Nodes of all trees are concatenated; ``roots`` gives each tree's first
node. A row goes left when its value is <= the threshold.

These functions run inside Spark tasks on Arrow batches: every tree is walked
for all rows of a batch at once, one level per step.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class FlatForest:
    feature: np.ndarray  # int32, index into ``features``; -1 at a leaf
    threshold: np.ndarray  # float64
    left: np.ndarray  # int32, global node index; -1 at a leaf
    right: np.ndarray  # int32
    counts: np.ndarray  # float64 (nodes, classes)
    roots: np.ndarray  # int32, one global node index per tree
    features: list[str]  # feature name per index
    depth: int  # edges on the longest root-to-leaf path

    @property
    def num_classes(self) -> int:
        return self.counts.shape[1]

    @property
    def num_trees(self) -> int:
        return len(self.roots)

    def leaf_values(self) -> np.ndarray:
        """Class distribution per node: counts divided by their sum."""
        cover = self.counts.sum(axis=1, keepdims=True)
        return np.divide(self.counts, cover, out=np.zeros_like(self.counts), where=cover > 0)

    def groups(self, most_bytes: int) -> list[FlatForest]:
        """The trees in order, cut into forests of at most ``most_bytes`` of node data; a larger tree stands alone."""
        ends = np.append(self.roots[1:], len(self.feature))
        most_nodes = most_bytes // (8 * (4 + self.num_classes))
        out, first = [], 0
        while first < self.num_trees:
            start = self.roots[first]
            after = max(first + 1, int(np.searchsorted(ends, start + most_nodes, side="right")))
            nodes = slice(start, ends[after - 1])
            left, right = (np.where(side[nodes] >= 0, side[nodes] - start, -1) for side in (self.left, self.right))
            roots = self.roots[first:after] - start
            out.append(FlatForest(self.feature[nodes], self.threshold[nodes], left, right, self.counts[nodes], roots,
                                  self.features, self.depth))
            first = after
        return out


def tree_depth(left: np.ndarray, right: np.ndarray, root: int) -> int:
    depth, frontier = 0, np.array([root])
    while True:
        children = np.concatenate([left[frontier], right[frontier]])
        children = children[children >= 0]
        if children.size == 0:
            return depth
        depth, frontier = depth + 1, children


def reached_leaves(forest: FlatForest, x: np.ndarray) -> np.ndarray:
    """Global index of the leaf each row reaches in each tree, shape (trees, rows)."""
    n, p = x.shape
    values, every = x.ravel(), np.arange(n)
    out = np.empty((forest.num_trees, n), np.int64)
    # Where a value goes: the right child, then the left one.
    children = np.column_stack([forest.right, forest.left]).ravel()
    for leaves, root in zip(out, forest.roots, strict=True):
        rows, node = every, np.full(n, root, np.int64)
        while len(rows):
            feature = forest.feature[node]
            inner = feature >= 0
            if not inner.all():
                leaves[rows[~inner]] = node[~inner]
                rows, node, feature = rows[inner], node[inner], feature[inner]
            node = children[2 * node + (values[rows * p + feature] <= forest.threshold[node])]
    return out


def predict_proba(forest: FlatForest, x: np.ndarray, values: np.ndarray | None = None) -> np.ndarray:
    """Mean over trees of the reached leaf's class distribution, shape (rows, classes).

    ``values`` is the forest's ``leaf_values()`` where the caller has it already.
    """
    values = forest.leaf_values() if values is None else values
    total = np.zeros((len(x), values.shape[1]))
    for leaves in reached_leaves(forest, x):
        total += values[leaves]
    return total / forest.num_trees
