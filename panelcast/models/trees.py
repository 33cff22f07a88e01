"""Decision trees stored as flat arrays for vectorized scoring of Arrow batches.

Input rows are passed as a feature matrix of shape (n_features, n_rows).
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa

# Class probabilities this close count as tied, so summation order cannot change a prediction.
TIE_TOLERANCE = 1e-12

# Up to this many nodes, evaluating every split on all rows is faster than per-row traversal.
_SMALL_TREE_NODES = 512


def feature_matrix(
    batch: pa.RecordBatch | pa.Table, features: Sequence[str]
) -> np.ndarray:
    return np.stack(
        [np.asarray(batch.column(name), dtype=np.float64) for name in features]
    )


def most_probable_class(probs: np.ndarray) -> np.ndarray:
    """Return the most probable class along axis 0, breaking ties by lowest class index."""
    tie_threshold = probs.max(axis=0) - TIE_TOLERANCE
    predictions = np.zeros(tie_threshold.shape, dtype=np.int64)
    unresolved = np.ones(tie_threshold.shape, dtype=bool)
    for class_probs in probs[:-1]:
        unresolved &= class_probs < tie_threshold
        predictions += unresolved
    return predictions


@dataclass(frozen=True, eq=False)
class Tree:
    """A decision tree as per-node arrays in preorder, so a left child directly follows its parent.

    A value at or below a node's threshold goes left. `right` is -1 for a leaf.
    """

    node_no: np.ndarray
    parent: np.ndarray
    depth: np.ndarray
    right: np.ndarray
    feature_no: np.ndarray
    threshold: np.ndarray
    gain: np.ndarray
    class_counts: np.ndarray
    leaf_value: np.ndarray
    weight: float

    @classmethod
    def from_nodes(cls, nodes: Sequence[Mapping[str, Any]]) -> "Tree":
        nodes_by_no = {node["node_no"]: node for node in nodes}
        visited, stack = [], [(0, -1, 0)]
        while stack:
            node_no, parent, depth = stack.pop()
            node = {**nodes_by_no.pop(node_no), "parent": parent, "depth": depth}
            if node["left_no"] >= 0:
                stack.append((node["right_no"], len(visited), depth + 1))
                stack.append((node["left_no"], len(visited), depth + 1))
            visited.append(node)

        index_by_no = {node["node_no"]: i for i, node in enumerate(visited)}
        fields = "node_no parent depth feature_no threshold gain class_counts leaf_value".split()
        return cls(
            **{name: np.array([node[name] for node in visited]) for name in fields},
            right=np.array([index_by_no.get(node["right_no"], -1) for node in visited]),
            weight=visited[0]["weight"],
        )

    @property
    def leaves(self) -> np.ndarray:
        """Leaf indices, from left to right."""
        return np.flatnonzero(self.right < 0)

    @property
    def majority(self) -> np.ndarray:
        """Each node's majority class, with ties broken by lowest class index."""
        return self.class_counts.argmax(axis=1)

    @property
    def shares(self) -> np.ndarray:
        """Class proportions of each node's training rows, indexed as `shares[class][node]`."""
        return self.class_counts.T / np.maximum(self.class_counts.sum(axis=1), 1)

    def route(self, matrix: np.ndarray) -> np.ndarray:
        """Return the index of the leaf that each row reaches."""
        if 1 < len(self.right) <= _SMALL_TREE_NODES:
            return self._route_by_splits(matrix)
        node_indices = np.zeros(matrix.shape[1], dtype=np.intp)
        while (active_rows := np.flatnonzero(self.right[node_indices] >= 0)).size:
            current = node_indices[active_rows]
            goes_right = (
                matrix[self.feature_no[current], active_rows] > self.threshold[current]
            )
            node_indices[active_rows] = np.where(
                goes_right, self.right[current], current + 1
            )
        return node_indices

    def _route_by_splits(self, matrix: np.ndarray) -> np.ndarray:
        """Compute leaf indices bottom-up. Relies on right subtree indices exceeding left ones."""
        stack = []
        for node in reversed(range(len(self.right))):
            if self.right[node] < 0:
                stack.append(np.int16(node))
            else:
                goes_right = matrix[self.feature_no[node]] > self.threshold[node]
                stack.append(np.maximum(stack.pop(), goes_right * stack.pop()))
        return stack.pop().astype(np.intp)

    def cut_back(self, max_depth: int, min_gain: float) -> np.ndarray:
        """Map each leaf index to its terminal node after pruning to stricter limits.

        Greedy training picks the same splits regardless of these limits and only stops earlier. As
        in training, sibling leaves that end up predicting the same class are merged.
        """
        is_leaf = (self.right < 0) | (self.depth >= max_depth) | (self.gain < min_gain)
        majority = self.majority
        for node in np.flatnonzero(~is_leaf)[::-1]:
            left, right = node + 1, self.right[node]
            is_leaf[node] = (
                is_leaf[left] and is_leaf[right] and majority[left] == majority[right]
            )
        terminal_nodes = np.arange(len(is_leaf))
        for node in range(1, len(is_leaf)):
            if is_leaf[terminal_nodes[self.parent[node]]]:
                terminal_nodes[node] = terminal_nodes[self.parent[node]]
        return terminal_nodes

    def leaf_rules(self, features: Sequence[str]) -> list[dict[str, Any]]:
        """Return each leaf's decision path, e.g. `lag_pg <= 10105.5 AND lag_ug > 80.5`."""
        paths = [[]]
        for node, parent in enumerate(self.parent[1:], start=1):
            operator = "<=" if node == parent + 1 else ">"
            threshold = np.format_float_positional(
                self.threshold[parent] + 0.0, trim="0"
            )
            feature = features[self.feature_no[parent]]
            paths.append([*paths[parent], f"{feature} {operator} {threshold}"])
        return [
            {
                "leaf_no": leaf_no,
                "node_no": int(self.node_no[leaf]),
                "depth": len(paths[leaf]),
                "rule": " AND ".join(paths[leaf]),
                "prediction": float(self.class_counts[leaf].argmax()),
                "n_rows": int(self.class_counts[leaf].sum()),
                "class_counts": self.class_counts[leaf].tolist(),
            }
            for leaf_no, leaf in enumerate(self.leaves)
        ]


@dataclass(frozen=True, eq=False)
class Ensemble:
    """A tree ensemble. Its *score* is the margin if boosted, else the mean class probabilities."""

    model_id: int
    boosted: bool
    cuts: np.ndarray
    trees: tuple[Tree, ...]

    @classmethod
    def all_from(cls, nodes: pa.Table) -> list["Ensemble"]:
        """Build one ensemble per model id from a registry's node table."""
        nodes_by_model = defaultdict(lambda: defaultdict(list))
        for node in nodes.to_pylist():
            nodes_by_model[node["model_id"]][node["tree_no"]].append(node)
        return [
            cls(
                model_id,
                boosted=trees[0][0]["kind"] == "boosted",
                cuts=np.array(trees[0][0]["cuts"]),
                trees=tuple(
                    Tree.from_nodes(trees[tree_no]) for tree_no in sorted(trees)
                ),
            )
            for model_id, trees in sorted(nodes_by_model.items())
        ]

    def labels(self, target: pa.Array) -> np.ndarray:
        return np.searchsorted(self.cuts, np.asarray(target), side="right")

    def _outputs(self, matrix: np.ndarray) -> Iterator[np.ndarray]:
        for tree in self.trees:
            node_values = tree.weight * tree.leaf_value if self.boosted else tree.shares
            yield node_values.take(tree.route(matrix), axis=-1)

    def score(self, matrix: np.ndarray) -> np.ndarray:
        total = sum(self._outputs(matrix))
        return total if self.boosted else total / len(self.trees)

    def growing_scores(self, matrix: np.ndarray) -> Iterator[np.ndarray]:
        """Yield staged scores: using the first tree, then the first two, and so on."""
        total = 0.0
        for n_trees, output in enumerate(self._outputs(matrix), start=1):
            total = total + output
            yield total if self.boosted else total / n_trees

    def predictions(self, score: np.ndarray) -> np.ndarray:
        return (
            (score > 0).astype(np.int64) if self.boosted else most_probable_class(score)
        )

    def probabilities(self, score: np.ndarray) -> np.ndarray:
        """Convert scores to `probabilities[class][row]`."""
        if not self.boosted:
            return score
        return np.exp(-np.logaddexp(0.0, np.stack([2 * score, -2 * score])))
