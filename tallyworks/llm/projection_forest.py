"""A forest of random-projection spill trees (Dasgupta and Sinha, 2013).

Each cell splits its vectors by a random hyperplane through the origin, and a vector close to the
hyperplane is assigned to both children. The hyperplane is seeded by the cell's id, so trees are
never stored or broadcast. The probability that a split separates two vectors depends only on their
angle, regardless of the data distribution, and determines the number of trees for a given recall.

Vectors are shuffled by branch, a cell of about `LEAVES_PER_BRANCH` leaves, and each task splits its
branches further. When both vectors of a pair spill at the same split, the pair is assigned to the
lower child. Bit `d` of the `spills` bitmask marks the upper copy at depth `d`, so a pair's bitmasks
are disjoint in at most one leaf per tree.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from statistics import NormalDist
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.arrays import splitmix64, run_start_mask, seeded_uniforms
from tallyworks.sources.scratch import materialize_if_any

MIN_TREES = 8
LEAVES_PER_BRANCH = 8

# A unit vector's projection is standard normal. Within this margin of 0 it spills to both children.
SPILL_MARGIN = 0.1

# A cell that exceeds its target size by this factor is split further.
BRANCH_SKEW_FACTOR = 4

_MAX_DEPTH = 63
_SHRINK_FACTOR = 1 / NormalDist().cdf(SPILL_MARGIN)
_BATCH_VALUES = 1 << 17


class _Places(NamedTuple):
    """Assignments of matrix rows to tree cells. A spilled row has multiple assignments."""

    row: np.ndarray
    cell: np.ndarray
    depth: np.ndarray
    spills: np.ndarray

    def take(self, indices: np.ndarray) -> "_Places":
        return _Places(*(column[indices] for column in self))

    @classmethod
    def of(cls, rows: pa.Table | pa.RecordBatch) -> "_Places":
        return cls(
            np.arange(len(rows)), *(rows[name].to_numpy() for name in cls._fields[1:])
        )


@dataclass(frozen=True)
class Forest:
    """The layout of a forest over `count` vectors.

    Each DataFrame in `splits` holds the `cell` and `size` of oversized branches to split again.
    `clusters` holds any that remain oversized because their vectors are too similar to separate.
    """

    trees: range
    count: int
    branch_size: int
    splits: tuple[DataFrame, ...] = ()
    clusters: DataFrame | None = None

    def branches(self, vectors: DataFrame, trees: Sequence[int]) -> DataFrame:
        """Return one row per `vector` and assigned branch, adding `cell`, `depth` and `spills`.

        `size` is the size of the parent cell split in the last pass, or 0 if there was none.
        """
        roots = F.array(*[F.xxhash64(F.lit(tree), F.size("vector")) for tree in trees])
        rows = vectors.select(
            "*",
            F.explode(roots).alias("cell"),
            *[F.lit(0).cast("long").alias(name) for name in ("depth", "spills")],
            F.lit(self.count).cast("long").alias("size"),
        )
        assign_cells = partial(_assign_cells, size=self.branch_size)
        schema = rows.schema
        rows = rows.mapInArrow(assign_cells, schema)
        for oversized in self.splits:
            with_sizes = (
                rows.drop("size").join(oversized, "cell", "left").fillna(0, "size")
            )
            rows = with_sizes.select(schema.names).mapInArrow(assign_cells, schema)
        return rows


def build_forest(
    vectors: DataFrame, threshold: float, recall: float, leaf_size: int
) -> Forest:
    """Build the forest layout from branch row counts of a materialized table of distinct `vector`s.

    Uses enough trees for a pair with cosine similarity `threshold` to share a leaf with probability
    `recall`, assuming evenly distributed vectors. Oversized cells are split repeatedly as long as
    each pass at least halves them.
    """
    count = vectors.count()
    num_trees = _required_tree_count(
        int(_required_depths(count, leaf_size)), threshold, recall
    )
    forest = Forest(range(num_trees), count, LEAVES_PER_BRANCH * leaf_size)
    clusters = []
    while True:
        oversized = materialize_if_any(
            forest.branches(vectors.select("vector"), forest.trees)
            .filter(F.col("size") > 0)
            .groupBy("cell", F.col("size").alias("parent_size"))
            .agg(F.count("*").alias("size"))
            .filter(F.col("size") > BRANCH_SKEW_FACTOR * forest.branch_size),
            "crowded",
        )
        if oversized is None:
            break
        halved = 2 * F.col("size") <= F.col("parent_size")
        unsplittable, splittable = (
            oversized.filter(cond).select("cell", "size") for cond in (~halved, halved)
        )
        if not unsplittable.isEmpty():
            clusters.append(unsplittable)
        if splittable.isEmpty():
            break
        forest = replace(forest, splits=(*forest.splits, splittable))
    return replace(
        forest, clusters=reduce(DataFrame.union, clusters) if clusters else None
    )


def iter_leaves(
    branch: pa.Table, matrix: np.ndarray, leaf_size: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Split a branch and yield (id, row indices, spill masks) for each leaf with multiple rows."""
    unit_vectors = _l2_normalise(matrix)
    pending = [_Places.of(branch)]
    while pending:
        parent = pending.pop()
        assigned = _descend(
            unit_vectors, parent, _required_depths(len(parent.row), leaf_size)
        )
        order = assigned.cell.argsort(kind="stable")
        for members in np.split(
            order, np.flatnonzero(run_start_mask(assigned.cell[order]))[1:]
        ):
            cell = assigned.take(members)
            if BRANCH_SKEW_FACTOR * leaf_size < len(members) <= len(parent.row) / 2:
                pending.append(cell)
            elif len(members) > 1:
                yield cell.cell[0], cell.row, cell.spills


def to_scaled_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack equal-length vectors into a float64 matrix, scaling rows so squaring cannot overflow.

    Each scale factor is a power of two, so cosine similarities stay bit-for-bit identical.
    """
    matrix = np.asarray(pc.list_flatten(vectors), np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _l2_normalise(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _required_depths(sizes: np.ndarray | int, target_size: int) -> np.ndarray:
    return np.ceil(
        np.log(np.maximum(sizes / target_size, 1)) / math.log(_SHRINK_FACTOR)
    )


def _required_tree_count(depth: int, threshold: float, recall: float) -> int:
    """Return the number of trees needed to reach `recall` at cosine similarity `threshold`.

    A split separates a pair only if the entire spill region lies between their projections.
    """
    normal = NormalDist()
    distance = math.sqrt(max(2 - 2 * threshold, 1e-2))
    gap = 2 * SPILL_MARGIN / distance
    separation_prob = (
        2 * distance * normal.pdf(0) * (normal.pdf(gap) - gap * normal.cdf(-gap))
    )
    tree_miss_prob = 1 - (1 - separation_prob) ** max(depth, 1)
    return max(MIN_TREES, math.ceil(math.log(1 - recall) / math.log(tree_miss_prob)))


def _assign_cells(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Assign each vector to descendant cells deep enough to reach the target cell `size`."""
    for batch in batches:
        dims = pc.list_value_length(batch["vector"])
        for dim in dims.unique().to_pylist():
            group, chunk_size = batch.filter(pc.equal(dims, dim)), max(
                _BATCH_VALUES // dim, 1
            )
            for chunk in (
                group[i : i + chunk_size] for i in range(0, len(group), chunk_size)
            ):
                levels = _required_depths(chunk["size"].to_numpy(), size)
                assigned = _descend(
                    _l2_normalise(to_scaled_matrix(chunk["vector"])),
                    _Places.of(chunk),
                    levels,
                )
                rows, updates = chunk.take(assigned.row), assigned._asdict()
                yield pa.record_batch(
                    {name: updates.get(name, rows[name]) for name in chunk.column_names}
                )


def _descend(
    unit_vectors: np.ndarray, assignments: _Places, levels: np.ndarray
) -> _Places:
    target_depths = np.minimum(assignments.depth + levels, _MAX_DEPTH)
    while (active := assignments.depth < target_depths).any():
        cell_ids, cell_indices = np.unique(assignments.cell, return_inverse=True)
        u_radius, u_angle = np.hsplit(
            seeded_uniforms(cell_ids, 2 * unit_vectors.shape[1]), 2
        )
        normals = np.sqrt(-2 * np.log(u_radius)) * np.cos(2 * math.pi * u_angle)
        projections = np.einsum(
            "ij,ij->i", unit_vectors[assignments.row], normals[cell_indices]
        )
        below = active & (projections <= SPILL_MARGIN)
        above = active & (projections > -SPILL_MARGIN)
        side, source = np.nonzero([~active, below, above])
        (row, cell, depth, spills), target_depths = (
            assignments.take(source),
            target_depths[source],
        )
        descended, is_upper = side > 0, side == 2
        assignments = _Places(
            row,
            np.where(
                descended,
                splitmix64(np.where(is_upper, ~cell, cell)).view(np.int64),
                cell,
            ),
            depth + descended,
            spills | (is_upper & below[source]).astype(np.int64) << depth,
        )
    return assignments
