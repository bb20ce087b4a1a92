"""Distributed k-nearest-neighbour join by Euclidean distance, for query and example tables of any size.

The examples' vector space is partitioned into cells. Each query first searches its own cell to get an upper bound on
the distance to its k-th neighbour, and then probes only the other cells within that distance.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureworks.operators.batches import lists_to_matrix
from featureworks.operators.lookups import broadcast_if_small, adaptive_skew_join
from featureworks.operators.ordering import top_k_per_group
from featureworks.operators.space import SpaceCells
from featureworks.session import run_concurrently
from featureworks.sources.scratch import materialize

DISTANCES_PER_STEP = 1 << 18
ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class NeighbourSearch:
    """Configurable k-nearest-neighbour search.

    With a ``reach`` of 1 the result is exact. Below 1, a query probes only the cells within that fraction of its
    distance bound, so any missed neighbour is at least ``reach`` times as far away as the last one returned.
    ``rows_per_cell`` and ``rows_per_tile`` control partitioning and never change an exact result.
    """

    k: int = 5
    reach: float = 1.0
    rows_per_cell: int = 1024
    rows_per_tile: int = 8192

    def join(
        self, queries: DataFrame, examples: DataFrame, *, exclude_self: bool = False
    ) -> DataFrame:
        """Return the ``k`` nearest examples for each query, breaking ties by lowest id.

        ``queries`` has ``query_id`` and ``vector``; ``examples`` has ``neighbour_id``, ``label`` and ``vector``.
        Returns ``query_id``, ``neighbour_id``, ``label``, ``squared_distance`` and a 1-based ``neighbour_rank``.
        The examples are scanned several times, so they should come from a materialized table.
        """
        k = self.k + exclude_self
        queries = queries.select("query_id", "vector")
        examples = examples.select("neighbour_id", "label", "vector")
        types = dict(queries.dtypes + examples.dtypes)
        neighbour_type = f"struct<neighbour_id: {types['neighbour_id']}, label: {types['label']}, squared_distance: double>"
        schema = f"query_id {types['query_id']}, found array<{neighbour_type}>"

        candidates = self._search_cells(queries, examples, k, schema).select(
            "query_id", F.inline("found")
        )
        if exclude_self:
            candidates = candidates.filter("query_id <> neighbour_id")
        order_by = [F.col("squared_distance"), F.col("neighbour_id")]
        return top_k_per_group(
            candidates, ["query_id"], order_by, self.k, "neighbour_rank"
        )

    def _search_cells(
        self, queries: DataFrame, examples: DataFrame, k: int, schema: str
    ) -> DataFrame:
        steps = partial(_limit_duplicate_points, examples, k), partial(
            SpaceCells.fit, examples, "vector", self.rows_per_cell
        )
        pruned, cells = run_concurrently(queries.sparkSession, steps)
        assign_steps = (
            partial(materialize, df.withColumn("cell", cells.cell_of("vector")))
            for df in (queries, pruned)
        )
        cell_queries, cell_examples = run_concurrently(
            queries.sparkSession, assign_steps
        )
        radius_scale = self.reach**2 * (1 + ROUNDING_TOLERANCE)

        def search_own_cell(
            key: tuple[pa.Scalar, ...], query_batch: pa.Table, example_batch: pa.Table
        ) -> pa.Table:
            own_cell, _, shard = (part.as_py() for part in key)
            points = lists_to_matrix(query_batch["vector"])
            neighbours, radii = _find_k_nearest(
                points, np.full(len(points), np.inf), example_batch, k
            )
            # Every shard of a cell gives a valid bound, so only shard 0 emits the other cells to probe.
            query_idx, cell_ids = cells.cells_within(
                points,
                radii * radius_scale if shard == 0 else np.full(len(points), -1.0),
            )
            other_cells = _group_into_lists(
                query_idx[cell_ids != own_cell],
                pa.array(cell_ids[cell_ids != own_cell]),
                len(points),
            )
            columns = [
                query_batch["query_id"],
                neighbours,
                query_batch["vector"].cast(pa.list_(pa.float64())),
                radii,
                other_cells,
            ]
            return pa.table(
                columns, ["query_id", "found", "vector", "radius", "others"]
            )

        def search_other_cells(
            query_batch: pa.Table, example_batch: pa.Table
        ) -> pa.Table:
            neighbours, _ = _find_k_nearest(
                lists_to_matrix(query_batch["vector"]),
                query_batch["radius"].to_numpy(),
                example_batch,
                k,
            )
            return pa.table({"query_id": query_batch["query_id"], "found": neighbours})

        first_pass_schema = (
            f"{schema}, vector array<double>, radius double, others array<long>"
        )
        first_pass = materialize(
            self._meet(cell_queries, cell_examples, search_own_cell, first_pass_schema)
        )
        probes = first_pass.select(
            "query_id", "vector", "radius", F.explode("others").alias("cell")
        )
        return first_pass.select("query_id", "found").unionByName(
            self._meet(probes, cell_examples, search_other_cells, schema)
        )

    def _tiles(self, df: DataFrame, output_col: str) -> DataFrame:
        return df.groupBy("cell").agg(
            F.ceil(F.count("*") / self.rows_per_tile).alias(output_col)
        )

    def _meet(
        self, queries: DataFrame, examples: DataFrame, search_fn: Callable, schema: str
    ) -> DataFrame:
        """Cogroup both sides by cell and apply ``search_fn``, salting skewed cells into tiles of bounded size."""
        tile_counts = materialize(
            self._tiles(queries, "lanes").join(self._tiles(examples, "shards"), "cell")
        )
        left = adaptive_skew_join(queries, tile_counts, ["cell"]).selectExpr(
            *queries.columns,
            "pmod(xxhash64(query_id), lanes) AS lane",
            "explode(sequence(0L, shards - 1)) AS shard",
        )
        right = adaptive_skew_join(examples, tile_counts, ["cell"]).selectExpr(
            *examples.columns,
            "explode(sequence(0L, lanes - 1)) AS lane",
            "pmod(xxhash64(neighbour_id), shards) AS shard",
        )
        tile_keys = ["cell", "lane", "shard"]
        return (
            left.groupBy(*tile_keys)
            .cogroup(right.groupBy(*tile_keys))
            .applyInArrow(search_fn, schema)
        )


def _limit_duplicate_points(examples: DataFrame, k: int) -> DataFrame:
    """Keep the ``k`` lowest ids per vector. The rest are never selected, and no cell split could separate them.

    Vectors with more than ``k`` copies are detected by hash, so only those rows need to be sorted.
    """
    hashed = examples.withColumn("point", F.xxhash64("vector"))
    hot_keys = broadcast_if_small(
        materialize(
            hashed.groupBy("point").count().filter(F.col("count") > k).select("point")
        )
    )
    duplicates, remaining = (
        hashed.join(hot_keys, "point", how) for how in ("left_semi", "left_anti")
    )
    top_k = top_k_per_group(
        duplicates, ["point", "vector"], [F.col("neighbour_id")], k, "copy"
    )
    return remaining.select(*examples.columns).union(top_k.select(*examples.columns))


def _find_k_nearest(
    points: np.ndarray, radii: np.ndarray, examples: pa.Table, k: int
) -> tuple[pa.Array, np.ndarray]:
    """Return each point's ``k`` nearest examples within its squared radius, and the radii tightened to the k-th."""
    examples = examples.sort_by("neighbour_id")
    vectors = lists_to_matrix(examples["vector"])
    nearest = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
    for query_idx, example_idx in _find_candidate_pairs(points, radii, vectors, k):
        distances = ((points[query_idx] - vectors[example_idx]) ** 2).sum(axis=1)
        top_k = np.lexsort((example_idx, distances, query_idx))[
            _rank_within_groups(query_idx) < k
        ]
        nearest.append((query_idx[top_k], example_idx[top_k], distances[top_k]))
    query_idx, example_idx, distances = map(np.concatenate, zip(*nearest))

    is_kth = _rank_within_groups(query_idx) == k - 1
    new_radii = radii.copy()
    new_radii[query_idx[is_kth]] = distances[is_kth]
    neighbours = (
        examples.select(["neighbour_id", "label"])
        .take(example_idx)
        .append_column("squared_distance", [distances])
    )
    return (
        _group_into_lists(
            query_idx, neighbours.to_struct_array().combine_chunks(), len(points)
        ),
        new_radii,
    )


def _find_candidate_pairs(
    points: np.ndarray, radii: np.ndarray, vectors: np.ndarray, k: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield candidate (query, example) indices using batched matrix products, with a tolerance for rounding error."""
    if not len(points) or not len(vectors):
        return
    point_norms = (points**2).sum(axis=1)
    vector_norms = (vectors**2).sum(axis=1)
    scaled_vectors = -2 * vectors.T
    tolerance = ROUNDING_TOLERANCE * (point_norms + vector_norms.max())
    batch_size = max(1, DISTANCES_PER_STEP // len(vectors))
    for start in range(0, len(points), batch_size):
        batch = slice(start, start + batch_size)
        # A point's squared norm is constant across its distances, so subtract it from the threshold instead.
        scores = points[batch] @ scaled_vectors
        thresholds = radii[batch] - point_norms[batch]
        scores += vector_norms
        if len(vectors) > k and np.isinf(thresholds).any():
            thresholds = np.minimum(
                thresholds, np.partition(scores, k - 1, axis=1)[:, k - 1]
            )
        query_idx, example_idx = np.divmod(
            np.flatnonzero(scores <= (thresholds + tolerance[batch])[:, None]),
            len(vectors),
        )
        yield start + query_idx, example_idx


def _rank_within_groups(group_ids: np.ndarray) -> np.ndarray:
    """Return each entry's 0-based position within its group. ``group_ids`` must be sorted."""
    return np.arange(len(group_ids)) - np.searchsorted(group_ids, group_ids)


def _group_into_lists(
    group_ids: np.ndarray, values: pa.Array, num_groups: int
) -> pa.Array:
    """Build ``num_groups`` lists, with value i in list ``group_ids[i]``. ``group_ids`` must be sorted."""
    return pa.ListArray.from_arrays(
        np.searchsorted(group_ids, np.arange(num_groups + 1)), values
    )
