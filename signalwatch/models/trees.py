"""Binary trees stored as flat arrays, for vectorized traversal of many trees by a batch of epochs.

In a table, each tree is one row of equal-length lists with one entry per node. The root comes
first, and a leaf has -1 for its children and its feature.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

TREE_SCHEMA = (
    "tree_id bigint, left_child array<int>, right_child array<int>, "
    "split_feature array<int>, split_cut array<double>"
)
# Maximum number of nodes per broadcast, at 40 bytes each.
MAX_BROADCAST_NODES = 1 << 23

_TRAVERSALS_PER_CHUNK = 1 << 15


def node_values(table: pa.Table, name: str) -> np.ndarray:
    """Validate a list column of a tree table and flatten it in tree order."""
    if pc.list_value_length(table[name]) != pc.list_value_length(table["left_child"]):
        raise ValueError(f"a tree's {name} does not have one entry per node")
    values = pc.list_flatten(table[name]).to_numpy()
    if not np.isfinite(values).all():
        raise ValueError(f"a tree's {name} has a missing or non-finite entry")
    return values


@dataclass(frozen=True)
class Trees:
    """Nodes of a tree ensemble. Values above ``cut`` go right, and leaves point to themselves."""

    roots: np.ndarray
    children: np.ndarray
    feature: np.ndarray
    cut: np.ndarray
    depth: int

    @classmethod
    def from_table(cls, table: pa.Table, width: int, *, ties_go_left: bool) -> Trees:
        """Load trees with ``width`` input features. Raise ValueError if any is malformed."""
        sizes = pc.list_value_length(table["left_child"]).to_numpy().astype(np.intp)
        if len(sizes) == 0 or sizes.min() < 1:
            raise ValueError("a tree model has no tree, or a tree without nodes")
        left, right, feature, threshold = (
            node_values(table, name)
            for name in ("left_child", "right_child", "split_feature", "split_cut")
        )
        roots = np.cumsum(sizes) - sizes
        is_split = left >= 0
        child_idx = np.column_stack([left, right])
        if ((child_idx < 1) | (child_idx >= np.repeat(sizes, sizes)[:, None]))[
            is_split
        ].any():
            raise ValueError("a tree's child lies outside the tree")
        if ((feature < 0) | (feature >= width))[is_split].any():
            raise ValueError(f"a tree splits on a feature outside the list of {width}")
        children = np.where(
            is_split[:, None],
            child_idx + np.repeat(roots, sizes)[:, None],
            np.arange(len(left))[:, None],
        )
        depth, frontier = 0, roots
        while len(frontier := np.unique(children[frontier[is_split[frontier]]])):
            if (depth := depth + 1) > sizes.max():
                raise ValueError("a tree's children form a cycle")
        return cls(
            roots,
            children,
            np.where(is_split, feature, 0).astype(np.intp),
            threshold if ties_go_left else np.nextafter(threshold, -np.inf),
            depth,
        )

    @classmethod
    def joined(cls, parts: Sequence[Trees]) -> Trees:
        """Concatenate several ensembles, preserving tree order."""
        offsets = list(accumulate((len(part.cut) for part in parts), initial=0))
        return cls(
            np.concatenate(
                [offset + part.roots for offset, part in zip(offsets, parts)]
            ),
            np.concatenate(
                [offset + part.children for offset, part in zip(offsets, parts)]
            ),
            np.concatenate([part.feature for part in parts]),
            np.concatenate([part.cut for part in parts]),
            max(part.depth for part in parts),
        )

    def restricted(self, nodes: np.ndarray, roots: np.ndarray, depth: int) -> Trees:
        """Return the subtrees rooted at ``roots``, pruned to ``nodes``, which must be sorted."""
        children = np.searchsorted(nodes, self.children[nodes])
        in_subtree = nodes.take(children, mode="clip") == self.children[nodes]
        children = np.where(in_subtree, children, np.arange(len(nodes))[:, None])
        roots = np.searchsorted(nodes, roots)
        return Trees(roots, children, self.feature[nodes], self.cut[nodes], depth)

    def step(self, nodes: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Advance each traversal one level, given the value of its node's split feature."""
        return self.children.take(2 * nodes + (values > self.cut.take(nodes)))

    def descend(
        self, matrix: np.ndarray, row_idx: np.ndarray, nodes: np.ndarray
    ) -> np.ndarray:
        """Return the leaves that rows ``row_idx`` reach from ``nodes``, with NumPy broadcasting."""
        row_offsets = row_idx * matrix.shape[1]
        nodes = nodes + np.zeros_like(row_offsets)
        for _ in range(self.depth):
            nodes = self.step(
                nodes, matrix.take(row_offsets + self.feature.take(nodes))
            )
        return nodes

    def chunks(self, matrix: np.ndarray) -> Iterator[np.ndarray]:
        """Yield float64 row chunks, sized so that traversing all trees fits in the CPU cache."""
        chunk_size = max(1, _TRAVERSALS_PER_CHUNK // len(self.roots))
        for start in range(0, len(matrix), chunk_size):
            yield matrix[start : start + chunk_size].astype(np.float64)

    def leaves(self, matrix: np.ndarray) -> np.ndarray:
        """Return the leaf that each row reaches in each tree, with shape (rows, trees)."""
        return self.descend(matrix, np.arange(len(matrix))[:, None], self.roots)

    def sum_leaves(self, matrix: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Sum each row's leaf values across all trees."""
        return np.concatenate(
            [
                values.take(self.leaves(chunk)).sum(axis=1)
                for chunk in self.chunks(matrix)
            ]
        )
