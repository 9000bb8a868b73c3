"""Path-dependent Tree SHAP for a flat forest, vectorised over rows.

For one leaf, let D be the distinct features tested on its root path. For a
feature j of D, merge the path's conditions into an interval (lo, hi] and let
z_j be the product of child-cover / parent-cover ratios of the edges that test
j. For a row x, o_j = 1 when lo < x_j <= hi, else 0. The leaf's value v then
contributes to feature i of D

    v * (o_i - z_i) * integral_0^1  prod_{j in D, j != i} (z_j + t (o_j - z_j)) dt

and to the base value v * prod_j z_j. Summed over leaves and averaged over
trees these are the path-dependent Tree SHAP values (Lundberg et al., Nature
Machine Intelligence 2, 2020). The integrand is a polynomial of degree |D| - 1,
so Gauss-Legendre quadrature on ceil(|D| / 2) points is exact.

Because o is 0 or 1, a leaf's weights depend only on which of its conditions
a row meets. When paths are short, the weights of every such pattern are
computed once per forest. Explaining rows then takes a table look-up per leaf
and condition, and for each feature one matrix product with the values of the
leaves that test it. Long paths fall back to evaluating the quadrature per row.
Memory per batch is bounded by slicing rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from flowforest.functions.forest_kernel import FlatForest


@dataclass
class LeafPaths:
    feature: np.ndarray  # (leaves, D) int, index into the forest's features; padding points at 0
    lo: np.ndarray  # (leaves, D)
    hi: np.ndarray  # (leaves, D)
    z: np.ndarray  # (leaves, D); 1 in padding
    valid: np.ndarray  # (leaves, D) bool
    value: np.ndarray  # (leaves, classes), already divided by the tree count
    base: np.ndarray  # (classes,)
    t: np.ndarray  # quadrature points in (0, 1)
    w: np.ndarray  # quadrature weights, summing to 1
    table: np.ndarray | None = None  # weights per condition and pattern, for short paths
    first: np.ndarray | None = None  # (leaves, D) where a condition's weights begin in the table


# Longest path (in distinct features) whose condition patterns are tabulated,
# and the most weights such a table may hold (2^D x D for a leaf with D features); it is shipped to every task.
MAX_TABLE_DEPTH = 10
MAX_TABLE_CELLS = 8_000_000
# Most entries of the matrix spreading slot weights onto features and classes.
MAX_SPREAD_CELLS = 8_000_000
# Leaves times rows that are looked up at once.
LOOKUP_CELLS = 500_000


def leaf_paths(forest: FlatForest) -> LeafPaths:
    """Flatten every tree into leaves with merged per-feature intervals."""
    cover = forest.counts.sum(axis=1)
    values = forest.leaf_values()
    leaves = []
    for root in forest.roots:
        stack = [(int(root), {})]
        while stack:
            node, conds = stack.pop()
            f = int(forest.feature[node])
            if f < 0:
                leaves.append((node, conds))
                continue
            thr = float(forest.threshold[node])
            for child, is_left in ((int(forest.left[node]), True), (int(forest.right[node]), False)):
                lo, hi, z = conds.get(f, (-np.inf, np.inf, 1.0))
                if is_left:
                    hi = min(hi, thr)
                else:
                    lo = max(lo, thr)
                nxt = dict(conds)
                nxt[f] = (lo, hi, z * cover[child] / cover[node])
                stack.append((child, nxt))
    depth = max([len(conds) for _, conds in leaves] + [1])
    n_leaves, n_classes = len(leaves), forest.num_classes
    feature = np.zeros((n_leaves, depth), dtype=np.int64)
    lo = np.full((n_leaves, depth), -np.inf)
    hi = np.full((n_leaves, depth), np.inf)
    z = np.ones((n_leaves, depth))
    valid = np.zeros((n_leaves, depth), dtype=bool)
    value = np.zeros((n_leaves, n_classes))
    base = np.zeros(n_classes)
    for k, (node, conds) in enumerate(leaves):
        value[k] = values[node] / forest.num_trees
        for d, (f, (a, b, zz)) in enumerate(sorted(conds.items())):
            feature[k, d], lo[k, d], hi[k, d], z[k, d], valid[k, d] = f, a, b, zz, True
        base += value[k] * np.prod(z[k])
    points = (depth + 1) // 2
    x, wts = np.polynomial.legendre.leggauss(points)
    paths = LeafPaths(feature, lo, hi, z, valid, value, base, (x + 1.0) / 2.0, wts / 2.0)
    own = valid.sum(axis=1)
    if depth <= MAX_TABLE_DEPTH and (own << own).sum() <= MAX_TABLE_CELLS:
        paths.table, paths.first = _pattern_table(paths)
    return paths


def _weights(z: np.ndarray, o: np.ndarray, t: np.ndarray, w: np.ndarray) -> np.ndarray:
    """(o - z) times the quadrature of the leave-one-out product, over the last axis of z and o."""
    diff = o - z
    factors = z[..., None] + t * diff[..., None]
    total = np.prod(factors, axis=-2, keepdims=True)
    return diff * ((total / factors) @ w)


def _pattern_table(paths: LeafPaths, chunk: int = 128) -> tuple[np.ndarray, np.ndarray]:
    """The weights of each leaf's conditions under every pattern of met conditions, and where each condition's begin."""
    own = paths.valid.sum(axis=1)
    sizes = own << own
    starts = np.cumsum(sizes) - sizes
    table, first = np.empty(sizes.sum()), starts[:, None] + (np.arange(paths.feature.shape[1]) << own[:, None])
    for depth in np.unique(own[own > 0]):
        bits = ((np.arange(2 ** depth)[:, None] >> np.arange(depth)[None, :]) & 1).astype(np.float64)
        same = np.flatnonzero(own == depth)
        for leaves in np.split(same, range(chunk, len(same), chunk)):
            z = np.broadcast_to(paths.z[leaves, None, :depth], (len(leaves), *bits.shape))
            weights = _weights(z, bits[None], paths.t, paths.w).transpose(0, 2, 1)
            table[starts[leaves, None] + np.arange(depth << depth)] = weights.reshape(len(leaves), -1)
    return table, first


def _looked_up(paths: LeafPaths, x: np.ndarray, n_features: int, value: np.ndarray) -> np.ndarray:
    """``shap_values`` by the pattern table, with rows along the last axis so that look-ups of a condition stay close."""
    out = np.zeros((len(x), n_features, value.shape[1]))
    tests = []
    for j in range(n_features):
        leaf, slot = np.nonzero(paths.valid & (paths.feature == j))
        if len(leaf):
            lo, hi, first = (a[leaf, slot][:, None] for a in (paths.lo, paths.hi, paths.first))
            tests.append((j, leaf, lo, hi, first, (1 << slot)[:, None].astype(np.int32), value[leaf]))
    step = max(1, LOOKUP_CELLS // len(paths.feature))
    for start in range(0, len(x), step):
        columns = np.ascontiguousarray(x[start : start + step].T)
        pattern = np.zeros((len(paths.feature), columns.shape[1]), np.int32)
        for j, leaf, lo, hi, _, bit, _ in tests:
            pattern[leaf] += ((columns[j] > lo) & (columns[j] <= hi)) * bit
        for j, leaf, _, _, first, _, leaf_value in tests:
            out[start : start + step, j] = paths.table[first + pattern[leaf]].T @ leaf_value
    return out


def _spread(paths: LeafPaths, n_features: int, value: np.ndarray) -> np.ndarray:
    """(leaves * D, n_features * classes) matrix taking slot weights to feature-class values."""
    n_leaves, depth = paths.feature.shape
    k = value.shape[1]
    spread = np.zeros((n_leaves, depth, n_features, k))
    leaf, slot = np.nonzero(paths.valid)
    spread[leaf, slot, paths.feature[leaf, slot], :] = value[leaf]
    return spread.reshape(n_leaves * depth, n_features * k)


def shap_values(paths: LeafPaths, x: np.ndarray, n_features: int, classes: np.ndarray | None = None,
                max_cells: int = 4_000_000) -> np.ndarray:
    """SHAP values of shape (rows, n_features, classes) for rows ``x`` (rows, n_features)."""
    value = paths.value if classes is None else paths.value[:, classes]
    if paths.table is not None:
        return _looked_up(paths, x, n_features, value)
    n, k = x.shape[0], value.shape[1]
    n_leaves, depth = paths.feature.shape
    out = np.zeros((n, n_features, k))
    spread = _spread(paths, n_features, value) if n_leaves * depth * n_features * k <= MAX_SPREAD_CELLS else None
    masks = None if spread is not None else [(paths.feature == j) & paths.valid for j in range(n_features)]
    per_row = n_leaves * depth * len(paths.t)
    step = max(1, max_cells // max(1, per_row))
    for start in range(0, n, step):
        xs = x[start:start + step]
        xv = xs[:, paths.feature]  # (r, L, D)
        inside = ((xv > paths.lo) & (xv <= paths.hi)) | ~paths.valid
        weight = _weights(np.broadcast_to(paths.z, inside.shape), inside.astype(np.float64), paths.t, paths.w)
        r = xs.shape[0]
        if spread is not None:
            out[start:start + r] = (weight.reshape(r, n_leaves * depth) @ spread).reshape(r, n_features, k)
        else:
            for j in range(n_features):
                if masks[j].any():
                    out[start:start + r, j, :] = np.where(masks[j], weight, 0.0).sum(axis=2) @ value
    return out
