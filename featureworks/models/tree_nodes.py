"""Saved tree models as node arrays, for named SQL functions and decision rules, which MLlib models do not support."""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featureworks.functions.columns import column
from featureworks.operators.batches import columns_to_matrix, lists_to_matrix
from featureworks.sources.files import read_json

SINGLE_TREE = "DecisionTreeClassificationModel"
CLASS_FOREST = "RandomForestClassificationModel"
BOOSTED_TREES = "GBTClassificationModel"

# Up to this depth, a tree has few nodes and a row's decision path fits in one byte.
SHALLOW_DEPTH = 8


@dataclass(frozen=True)
class TreeNodes:
    """The nodes of a tree or ensemble, stored in flat arrays.

    A row goes to the left child if its feature at index ``axis`` is at most ``threshold``, and otherwise to the right.
    Both children of a leaf point to the leaf itself, so all rows can take the same number of steps. ``prediction`` is a
    node's contribution to the ensemble sum: a scalar, or class probabilities for a random forest classifier.
    """

    kind: str
    features: tuple[str, ...]
    roots: np.ndarray
    axis: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    prediction: np.ndarray

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TreeNodes":
        """Load any saved tree model onto the driver. Its size is bounded by tree count and depth, not data volume."""
        metadata = read_json(spark, f"{path}/model.json")
        kind = metadata["kind"]
        nodes_df = spark.read.parquet(f"{path}/trees/data")
        node_exprs = (
            ("0 AS tree", "*")
            if kind == SINGLE_TREE
            else ("treeID AS tree", "nodeData.*")
        )
        flat_df = nodes_df.selectExpr(*node_exprs).selectExpr(
            "tree",
            "id",
            "bigint(greatest(split.featureIndex, 0))",
            "coalesce(get(split.leftCategoriesOrThreshold, 0), 0D)",
            "if(leftChild < 0, id, leftChild)",
            "if(rightChild < 0, id, rightChild)",
            "prediction",
            "impurityStats",
        )
        table = flat_df.toArrow().sort_by([("tree", "ascending"), ("id", "ascending")])
        tree_ids, node_ids, axis, threshold, left, right, prediction = (
            col.to_numpy() for col in table.columns[:-1]
        )
        if kind == CLASS_FOREST:
            class_counts = lists_to_matrix(table["impurityStats"])
            prediction = class_counts / class_counts.sum(axis=1, keepdims=True)
        if kind == BOOSTED_TREES:
            weights = [
                weight
                for _, _, weight in sorted(
                    spark.read.parquet(f"{path}/trees/treesMetadata").collect()
                )
            ]
            prediction = prediction * np.take(weights, tree_ids)
        root_offsets = np.arange(len(node_ids)) - node_ids
        children = np.column_stack([root_offsets + left, root_offsets + right])
        return cls(
            kind,
            tuple(metadata["features"]),
            np.unique(root_offsets),
            axis,
            threshold,
            children,
            prediction,
        )

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """Return the predicted class or probability for each row of a feature matrix."""
        find_leaves = self._sift if self._depth <= SHALLOW_DEPTH else self._walk
        total = np.zeros((len(rows), *self.prediction.shape[1:]))
        for leaves in find_leaves(rows):
            total += self.prediction.take(leaves, axis=0)
        if self.kind == CLASS_FOREST:
            return total.argmax(axis=1)
        return (
            1 / (1 + np.exp(-2 * total))
            if self.kind == BOOSTED_TREES
            else total / len(self.roots)
        )

    def score(self, df: DataFrame, name: str) -> DataFrame:
        """Add the output of :meth:`predict` as the double column ``name``.

        For ensembles of many shallow trees, this is faster than MLlib's row-by-row scoring.
        """

        @F.arrow_udf("double")
        def predict(*columns: pa.Array) -> pa.Array:
            return pa.array(self.predict(columns_to_matrix(columns)), pa.float64())

        return df.withColumn(name, predict(*map(column, self.features)))

    def cut_at(self, depth: int) -> "TreeNodes":
        """Return the trees truncated to ``depth``. Splits are greedy, so this matches training to that depth."""
        children = self.children.copy()
        for level in self._levels()[depth:]:
            children[level] = level[:, None]
        return replace(self, children=children)

    def leaf_count(self) -> int:
        """Count a single tree's leaves. As in MLlib, a subtree whose leaves share a prediction counts as one leaf."""
        counts = np.ones(len(self.axis), int)
        predictions = self.prediction.copy()
        for level in reversed(self._levels()):
            parents = level[~self._is_leaf(level)]
            left, right = self.children[parents].T
            leaf_totals = counts[left] + counts[right]
            counts[parents] = np.where(
                (leaf_totals == 2) & (predictions[left] == predictions[right]),
                1,
                leaf_totals,
            )
            predictions[parents] = predictions[left]
        (root,) = self.roots
        return int(counts[root])

    def rule(self) -> Column:
        """Return each row's root-to-leaf decision path as readable text. Intended for a single small tree."""

        def build_rule(node: int, conditions: list[str]) -> Column:
            if self._is_leaf(node):
                return F.lit(" AND ".join(conditions) or "true")
            feature = self.features[self.axis[node]]
            threshold = float(self.threshold[node])
            left = build_rule(
                self.children[node, 0], [*conditions, f"{feature} <= {threshold}"]
            )
            right = build_rule(
                self.children[node, 1], [*conditions, f"{feature} > {threshold}"]
            )
            return F.when(column(feature) <= threshold, left).otherwise(right)

        (root,) = self.roots
        return build_rule(root, [])

    def _walk(self, rows: np.ndarray) -> Iterator[np.ndarray]:
        """Traverse each tree node by node and yield the leaf index of every row."""
        values = rows.ravel()
        row_offsets = np.arange(len(rows)) * rows.shape[1]
        for root in self.roots:
            nodes = np.full(len(rows), root)
            for _ in range(self._depth):
                goes_left = values.take(
                    row_offsets + self.axis.take(nodes)
                ) <= self.threshold.take(nodes)
                nodes = self.children.take(2 * nodes + ~goes_left)
            yield nodes

    def _sift(self, rows: np.ndarray) -> Iterator[np.ndarray]:
        """Like :meth:`_walk`, but track each node's rows in a bitmask. Splits shared by trees are evaluated once."""
        splits, levels, leaves = self._full_trees
        columns = np.ascontiguousarray(rows.T)
        goes_right = ~np.array(
            [np.packbits(columns[int(axis)] <= threshold) for axis, threshold in splits]
        )
        for tree, tree_leaves in enumerate(leaves):
            node_masks = np.full_like(goes_right[:1], 0xFF)
            paths = np.zeros(len(rows), np.uint8)
            for level in levels:
                right_masks = node_masks & goes_right[level[tree]]
                paths += np.unpackbits(
                    np.bitwise_or.reduce(right_masks), count=len(rows)
                ) * np.uint8(len(right_masks))
                node_masks = np.concatenate([node_masks ^ right_masks, right_masks])
            yield tree_leaves.take(paths)

    @cached_property
    def _full_trees(self) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
        """The distinct splits, per-level split indices and leaves of the trees padded to full depth.

        Within each level, all left children precede the right children.
        """
        splits, split_indices = np.unique(
            np.column_stack([self.axis, self.threshold]), axis=0, return_inverse=True
        )
        nodes, levels = self.roots[:, None], []
        for _ in range(self._depth):
            levels.append(split_indices.take(nodes))
            nodes = np.hstack([self.children[nodes, 0], self.children[nodes, 1]])
        return splits, levels, nodes

    @cached_property
    def _depth(self) -> int:
        return len(self._levels()) - 1

    def _is_leaf(self, nodes: np.ndarray | int) -> np.ndarray:
        return self.children[nodes, 0] == nodes

    def _levels(self) -> list[np.ndarray]:
        levels = [self.roots]
        while not (is_leaf := self._is_leaf(levels[-1])).all():
            levels.append(self.children[levels[-1][~is_leaf]].ravel())
        return levels
