"""Partitioning of a feature space into balanced cells, so that nearby points can be matched with an equi-join."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureworks.functions.draws import uniform_by_key
from featureworks.operators.batches import lists_to_matrix

ROOT = 1
LAST_SPLITTABLE_NODE = 2**61
SAMPLES_PER_CELL = 24
SMALLEST_SIDE = 4
FAN_OUT = 2048
MAX_CELLS = 2**21
CUTS = pa.schema({"node": pa.int64(), "axis": pa.int32(), "cut": pa.float64()})


@dataclass(frozen=True)
class SpaceCells:
    """A k-d tree stored as arrays of splits. Node n has children 2n and 2n + 1, and each leaf is a cell.

    At 20 bytes per split and at most about ``MAX_CELLS`` splits, the tree is small enough to send to every executor.
    """

    nodes: np.ndarray
    axes: np.ndarray
    cuts: np.ndarray

    @classmethod
    def fit(
        cls, points_df: DataFrame, vector_col: str, rows_per_cell: int
    ) -> "SpaceCells":
        """Build the tree iteratively. In each iteration, one task per cell splits it using a small sample of its points.

        The sample is deduplicated, so a vector shared by many rows appears at most once.
        """
        row_count = points_df.count()
        target_cells = min(MAX_CELLS, math.ceil(row_count / rows_per_cell))
        planned_cells = 1
        splits = CUTS.empty_table()
        while planned_cells < target_cells:
            planned_cells = min(planned_cells * FAN_OUT, target_cells)
            sampled_df = points_df.filter(
                uniform_by_key([vector_col], planned_cells, "cells")
                < planned_cells * SAMPLES_PER_CELL / row_count
            )
            distinct_df = sampled_df.select(vector_col).distinct()
            by_cell = distinct_df.select(
                cls._of(splits).cell_of(vector_col).alias("cell"), vector_col
            ).groupBy("cell")
            new_splits = by_cell.applyInArrow(
                _split_cell, "node long, axis int, cut double"
            ).toArrow()
            splits = pa.concat_tables([splits, new_splits.cast(CUTS)])
        return cls._of(splits)

    @classmethod
    def _of(cls, splits: pa.Table) -> "SpaceCells":
        return cls(*(values.to_numpy() for values in splits.sort_by("node").columns))

    def cell_of(self, vector_col: str) -> Column:
        """Return the ID of the cell containing each point."""
        if not len(self.nodes):
            return F.lit(ROOT).cast("long")

        @F.arrow_udf("long")
        def find_cell(vectors: pa.Array) -> pa.Array:
            points = lists_to_matrix(vectors)
            nodes = np.full(len(points), ROOT)
            active_idx = np.arange(len(points))
            while len(active_idx):
                is_internal, split_idx = self._find(nodes[active_idx])
                active_idx = active_idx[is_internal]
                nodes[active_idx] = 2 * nodes[active_idx] + (
                    points[active_idx, self.axes[split_idx]] > self.cuts[split_idx]
                )
            return pa.array(nodes)

        return find_cell(vector_col)

    def cells_within(
        self, points: np.ndarray, squared_radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find the cells that intersect each point's search radius.

        Returns parallel arrays of point indices and cell IDs, sorted by point index.
        """
        point_idx = np.arange(len(points))
        nodes = np.full(len(points), ROOT)
        axis_sq_dists = np.zeros_like(points)
        matched_idx, matched_cells = [], []
        while len(point_idx):
            is_internal, split_idx = self._find(nodes)
            matched_idx.append(point_idx[~is_internal])
            matched_cells.append(nodes[~is_internal])
            point_idx = point_idx[is_internal]
            nodes = nodes[is_internal]
            axis_sq_dists = axis_sq_dists[is_internal]

            offsets = points[point_idx, self.axes[split_idx]] - self.cuts[split_idx]
            near_children = 2 * nodes + (offsets > 0)
            far_sq_dists = axis_sq_dists.copy()
            far_sq_dists[np.arange(len(point_idx)), self.axes[split_idx]] = offsets**2
            far_in_radius = far_sq_dists.sum(axis=1) <= squared_radii[point_idx]
            point_idx = np.concatenate([point_idx, point_idx[far_in_radius]])
            nodes = np.concatenate([near_children, near_children[far_in_radius] ^ 1])
            axis_sq_dists = np.concatenate([axis_sq_dists, far_sq_dists[far_in_radius]])
        point_idx = np.concatenate(matched_idx)
        cells = np.concatenate(matched_cells)
        order = np.argsort(point_idx, kind="stable")
        return point_idx[order], cells[order]

    def _find(self, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the internal (non-leaf) ``nodes`` and the array indices of their splits."""
        split_idx = np.searchsorted(self.nodes, nodes)
        is_internal = split_idx < np.searchsorted(self.nodes, nodes, side="right")
        return is_internal, split_idx[is_internal]


def _split_cell(sample: pa.Table) -> pa.Table:
    """Bisect a cell until each leaf has at most ``SAMPLES_PER_CELL`` sample points or cannot be split further."""
    splits = []
    stack = [(sample.column(0)[0].as_py(), lists_to_matrix(sample.column(1)))]
    while stack:
        node, points = stack.pop()
        if (
            len(points) > SAMPLES_PER_CELL
            and node <= LAST_SPLITTABLE_NODE
            and (best_split := _find_best_split(points))
        ):
            axis, threshold = best_split
            splits.append({"node": node, "axis": axis, "cut": threshold})
            is_above = points[:, axis] > threshold
            stack += [(2 * node, points[~is_above]), (2 * node + 1, points[is_above])]
    return pa.Table.from_pylist(splits, CUTS)


def _find_best_split(points: np.ndarray) -> tuple[int, float] | None:
    """Return the (axis, threshold) nearest the median on the highest-variance axis with a valid split, or None.

    A valid split falls between distinct values and leaves at least ``SMALLEST_SIDE`` points on each side.
    """
    for axis in np.argsort(-points.var(axis=0), kind="stable"):
        values = np.sort(points[:, axis])
        candidates = np.flatnonzero(np.diff(values)) + 1
        candidates = candidates[
            (candidates >= SMALLEST_SIDE) & (candidates <= len(values) - SMALLEST_SIDE)
        ]
        if len(candidates):
            best_idx = candidates[np.argmin(np.abs(candidates - len(values) / 2))]
            lower, upper = values[best_idx - 1 : best_idx + 1].tolist()
            return int(axis), min((lower + upper) / 2, math.nextafter(upper, lower))
    return None
