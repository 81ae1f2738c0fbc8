"""Regression trees grown level by level from histograms of binned rows.

Every feature value is replaced once by the number of its bin, one byte.  A
level of a tree then needs only the sum and the count of the residuals in each
bin of each open node, whatever the number of rows.

Residuals enter the sums as whole multiples of a small unit.  Whole numbers add
up to the same total in any order, so a tree does not depend on how its rows
are dealt over tasks.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, fields

import numpy as np

# Nodes whose histograms are held at the same time.
NODES_AT_ONCE = 64

# Rows per pair of bins from which counting pairs is faster.
PAIRED_ROWS = 2

# Values counted in one run when there are few rows.
VALUES_AT_ONCE = 16_384


@dataclass
class Tree:
    """Nodes of one tree in the order of their creation; the root is node 0.

    Rows of node ``i`` go to ``left[i]`` if their bin of ``feature[i]`` is at
    most ``bin[i]``, else to ``left[i] + 1``.  A leaf has the feature -1.
    ``value`` is the mean residual, ``gain`` the reduction of the summed squared
    error by the split.
    """

    feature: np.ndarray
    bin: np.ndarray
    left: np.ndarray
    value: np.ndarray
    gain: np.ndarray
    rows: np.ndarray

    def leaves(self, bins: np.ndarray, reached: np.ndarray | None = None) -> np.ndarray:
        """The leaf that each row of ``bins`` ends in, going on from the nodes ``reached`` so far."""
        node = np.zeros(len(bins), dtype=np.int64) if reached is None else reached.copy()
        open_rows = np.flatnonzero(self.feature[node] >= 0)
        while len(open_rows):
            at = node[open_rows]
            at = self.left[at] + (bins[open_rows, self.feature[at]] > self.bin[at])
            node[open_rows] = at
            open_rows = open_rows[self.feature[at] >= 0]
        return node

    def leaves_of_columns(self, columns: np.ndarray) -> np.ndarray:
        """The leaf that each row ends in, for bins held as one row per feature: whole columns are compared at once."""
        kind = np.min_scalar_type(len(self.feature)).type
        node = np.zeros(columns.shape[1], dtype=kind)
        feature, left, last = self.feature.tolist(), self.left.tolist(), self.bin.astype(columns.dtype)
        # Parents stand before their children.
        for parent in np.flatnonzero(self.feature >= 0).tolist():
            here, right = node == kind(parent), columns[feature[parent]] > last[parent]
            if kind is np.uint8:
                here, right = here.view(kind), right.view(kind)
            node += here * (right + kind(left[parent] - parent))
        return node


TREE_FIELDS = [f.name for f in fields(Tree)]


@dataclass
class Splits:
    """The best split of each node: its feature (-1 for none), bin and gain, and the sums of the node and its left side."""

    feature: np.ndarray
    bin: np.ndarray
    gain: np.ndarray
    total: np.ndarray
    rows: np.ndarray
    left_total: np.ndarray
    left_rows: np.ndarray


SPLIT_FIELDS = [f.name for f in fields(Splits)]


def histograms(
    columns: np.ndarray, features: np.ndarray, residual: np.ndarray, slot: np.ndarray, slots: int, n_bins: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sum and count of the residuals per slot, feature and bin; rows with a negative slot are left out.

    ``columns`` holds one row of bins per feature.  Many rows are counted by the pairs of bins of two features,
    few rows for several features at once; either way, fewer runs over the rows are needed.
    """
    inside = np.flatnonzero(slot >= 0)
    every = len(inside) == len(slot)
    residual, slot, size = residual[inside], slot[inside], slots * n_bins
    sums, counts = np.zeros((slots, len(features), n_bins)), np.zeros((slots, len(features), n_bins), dtype=np.int64)
    if len(inside) >= PAIRED_ROWS * size * n_bins:
        first, pair, at = slot * n_bins**2, np.empty(len(inside), dtype=np.uint16), np.empty(len(inside), dtype=np.int64)
        for i in range(0, len(features), 2):
            # A last feature without a partner is paired with itself.
            j = min(i + 1, len(features) - 1)
            one, other = (columns[f] if every else columns[f].take(inside) for f in features[[i, j]])
            np.multiply(one, n_bins, out=pair, dtype=np.uint16)
            np.add(first, np.add(pair, other, out=pair), out=at)
            for out, found in ((counts, np.bincount(at, None, size * n_bins)), (sums, np.bincount(at, residual, size * n_bins))):
                found = found.reshape(slots, n_bins, n_bins)
                out[:, i], out[:, j] = found.sum(axis=2), found.sum(axis=1)
        return sums, counts
    step = max(1, VALUES_AT_ONCE // max(len(inside), 1))
    first, residual = np.arange(step)[:, None] * size + slot * n_bins, np.tile(residual, step)
    for i in range(0, len(features), step):
        some = features[i : i + step]
        own = columns[some] if every else np.stack([columns[f].take(inside) for f in some])
        at = (first[: len(some)] + own).ravel()
        for out, found in (
            (counts, np.bincount(at, None, len(some) * size)),
            (sums, np.bincount(at, residual[: len(at)], len(some) * size)),
        ):
            out[:, i : i + step] = found.reshape(len(some), slots, n_bins).transpose(1, 0, 2)
    return sums, counts


def best_splits(sums: np.ndarray, counts: np.ndarray, features: np.ndarray, min_rows: int) -> Splits:
    """The split of each slot that reduces the squared error most; ties go to the first feature, then bin."""
    total, rows = sums[:, 0].sum(axis=1), counts[:, 0].sum(axis=1)
    left, left_rows = sums.cumsum(axis=2)[:, :, :-1], counts.cumsum(axis=2)[:, :, :-1]
    right, right_rows = total[:, None, None] - left, rows[:, None, None] - left_rows
    allowed = (left_rows >= min_rows) & (right_rows >= min_rows)
    gain = left**2 / np.maximum(left_rows, 1) + right**2 / np.maximum(right_rows, 1)
    gain = np.where(allowed, gain - (total**2 / np.maximum(rows, 1))[:, None, None], 0).reshape(len(total), -1)
    best = gain.argmax(axis=1)
    slots = np.arange(len(total))
    feature, at = np.divmod(best, left.shape[2])
    most = gain[slots, best]
    return Splits(
        np.where(most > 0, features[feature], -1), at, most, total, rows, left[slots, feature, at], left_rows[slots, feature, at]
    )


def grow(find_splits: Callable[[Tree, np.ndarray], Splits], max_depth: int, min_rows: int, unit: float) -> Tree:
    """Grow a tree; ``find_splits(tree, nodes)`` gives the best split of each open node."""
    tree = Tree(
        np.full(1, -1), np.zeros(1, dtype=np.int64), np.zeros(1, dtype=np.int64), np.zeros(1), np.zeros(1), np.zeros(1, dtype=np.int64)
    )
    level = np.zeros(1, dtype=np.int64)
    for depth in range(max_depth):
        found = find_splits(tree, level)
        if depth == 0:
            tree.value[0], tree.rows[0] = found.total[0] / max(found.rows[0], 1) / unit, found.rows[0]
        split = found.feature >= 0
        parents, n = level[split], 2 * int(split.sum())
        if not n:
            break
        first = len(tree.feature)
        tree.feature[parents], tree.bin[parents] = found.feature[split], found.bin[split]
        tree.left[parents] = first + np.arange(0, n, 2)
        tree.gain[parents] = found.gain[split] / unit**2
        totals = np.stack([found.left_total, found.total - found.left_total], axis=1)[split].ravel()
        rows = np.stack([found.left_rows, found.rows - found.left_rows], axis=1)[split].ravel()
        tree = Tree(
            np.r_[tree.feature, np.full(n, -1)],
            np.r_[tree.bin, np.zeros(n, dtype=np.int64)],
            np.r_[tree.left, np.zeros(n, dtype=np.int64)],
            np.r_[tree.value, totals / rows / unit],
            np.r_[tree.gain, np.zeros(n)],
            np.r_[tree.rows, rows],
        )
        level = first + np.flatnonzero(rows >= 2 * min_rows)
        if not len(level):
            break
    return tree


def slots_of(tree: Tree, nodes: np.ndarray, leaves: np.ndarray) -> np.ndarray:
    """Position in ``nodes`` of each row's present leaf, -1 if the leaf is not among them."""
    place = np.full(len(tree.feature), -1)
    place[nodes] = np.arange(len(nodes))
    return place[leaves]


def node_groups(nodes: np.ndarray) -> list[np.ndarray]:
    """The nodes in groups whose histograms fit in memory together."""
    return [nodes[i : i + NODES_AT_ONCE] for i in range(0, len(nodes), NODES_AT_ONCE)]
