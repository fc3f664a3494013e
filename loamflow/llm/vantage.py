"""Exact Hamming-distance search over 64-bit fingerprints using vantage-point trees (Yianilos, 1993).

Each node splits its fingerprints by Hamming distance to a vantage point. By the triangle inequality, if two are within
``reach`` of each other, their distances to that point differ by at most ``reach``. The inner branch therefore also
includes points up to ``reach`` beyond the radius, so every matching pair shares a branch and no cross-branch
comparisons are needed.

Each level replicates the fingerprints in this overlap, which is more than a quarter of them at a reach of 3. However, a
pair that differs in 3 bits differs in at most 1 bit in one of its 32-bit halves. Building one tree per half, with half
the reach, therefore finds every pair while replicating only a seventh. Leaves compare full fingerprints.

The top levels of each tree are built from a bounded sample and partition all fingerprints into overlapping shards. The
sample only affects the partitioning; any tree yields the same pairs. The lower levels are built within each task.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loamflow.llm.frames import left_join_lookup, uniform
from loamflow.models.graph import local_connected_components
from loamflow.parallel import spread
from loamflow.sources.folders import stage

SHARD_SIZE = 500_000
MAX_SAMPLE = 500_000
_SAMPLE_PER_SHARD = 32
_MIN_SHARD_SIZE = 256
_LEAF_SIZE = 256
_COMPARISON_BATCH_SIZE = 1 << 20
_MAX_VANTAGE_ATTEMPTS = 8
_HALF_BITS = 32


class VantageSplit(NamedTuple):
    """A node's vantage point and radius, with boolean masks selecting the fingerprints for each branch."""

    vantage: int
    radius: int
    inner: np.ndarray
    outer: np.ndarray


def _extract_half(fingerprints: np.ndarray, half: int) -> np.ndarray:
    return (fingerprints >> (_HALF_BITS * half)).astype(np.uint32)


def _find_split(
    points: np.ndarray, reach: int, rng: np.random.Generator
) -> VantageSplit | None:
    """Try a few vantage points and return the first split that clearly reduces the pairs to compare, or ``None``."""
    for attempt in range(_MAX_VANTAGE_ATTEMPTS):
        # An existing point splits a dense cluster best; a random value helps when all points are equidistant.
        vantage = (
            rng.integers(1 << _HALF_BITS, dtype=np.uint32)
            if attempt % 2
            else rng.choice(points)
        )
        distance = np.bitwise_count(points ^ vantage)
        cdf = np.cumsum(np.bincount(distance, minlength=_HALF_BITS + 1 + reach)) / len(
            points
        )
        pair_fraction = cdf[reach:] ** 2 + (1 - cdf[: _HALF_BITS + 1]) ** 2
        radius = int(np.argmin(pair_fraction))
        if pair_fraction[radius] < 0.9:
            return VantageSplit(
                int(vantage), radius, distance <= radius + reach, distance > radius
            )
    return None


@dataclass(frozen=True)
class Router:
    """The top levels of a vantage-point tree, stored as arrays indexed by node.

    ``inner`` is the index of a node's inner child, or 0 for a leaf. The outer child is at ``inner + 1``.
    """

    vantage: np.ndarray
    radius: np.ndarray
    inner: np.ndarray
    reach: int

    @classmethod
    def grow(cls, sample: np.ndarray, reach: int) -> "Router":
        """Build the tree, splitting until each leaf has at most ``_SAMPLE_PER_SHARD`` points or no useful split."""
        rng = np.random.default_rng(0)
        node_points = [sample]
        nodes = []
        for node_idx, points in enumerate(node_points):
            node_points[node_idx] = None
            split = (
                _find_split(points, reach, rng)
                if len(points) > _SAMPLE_PER_SHARD
                else None
            )
            nodes.append(
                (split.vantage, split.radius, len(node_points)) if split else (0, 0, 0)
            )
            node_points += [points[split.inner], points[split.outer]] if split else []
        vantage, radius, inner = np.array(nodes).T
        return cls(
            vantage.astype(np.uint32),
            radius.astype(np.uint8),
            inner.astype(np.int32),
            reach,
        )

    def route(self, points: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield, for each tree level, the indices of the points that reached a leaf and the indices of those leaves."""
        point_idx = np.arange(len(points))
        node_idx = np.zeros(len(points), np.int32)
        while len(point_idx):
            is_leaf = self.inner[node_idx] == 0
            yield point_idx[is_leaf], node_idx[is_leaf]
            point_idx = point_idx[~is_leaf]
            node_idx = node_idx[~is_leaf]
            distance = np.bitwise_count(points[point_idx] ^ self.vantage[node_idx])
            radius = self.radius[node_idx]
            is_inner = distance <= radius + self.reach
            is_outer = distance > radius
            point_idx = np.concatenate([point_idx[is_inner], point_idx[is_outer]])
            node_idx = np.concatenate(
                [self.inner[node_idx[is_inner]], self.inner[node_idx[is_outer]] + 1]
            )


def _leaf_representatives(fingerprints: np.ndarray, max_distance: int) -> np.ndarray:
    """Compare all pairs in a leaf, in batches, and return the lowest index in each fingerprint's connected component."""
    size = len(fingerprints)
    bits = fingerprints.view(np.uint64)
    roots = np.arange(size)
    batch_rows = max(_COMPARISON_BATCH_SIZE // size, 1)
    for start in range(0, size, batch_rows):
        matches = np.flatnonzero(
            np.bitwise_count(bits[start : start + batch_rows, None] ^ bits[start:])
            <= max_distance
        )
        left, right = np.divmod(matches, size - start)
        roots = local_connected_components(
            size, roots[left + start], roots[right + start]
        )[roots]
    return roots


def search_shard(fingerprints: np.ndarray, half: int, max_distance: int) -> np.ndarray:
    """Return the lowest index in each fingerprint's connected component, using the edges found by this half's tree."""
    rng = np.random.default_rng(0)
    points = _extract_half(fingerprints, half)
    pending, edges = [np.arange(len(points))], []
    while pending:
        members = pending.pop()
        if len(members) > _LEAF_SIZE and (
            split := _find_split(points[members], max_distance // 2, rng)
        ):
            pending += [members[split.inner], members[split.outer]]
        else:
            roots = members[_leaf_representatives(fingerprints[members], max_distance)]
            edges.append(np.stack([members, roots])[:, roots != members])
    return local_connected_components(len(points), *np.concatenate(edges, axis=1))


def _assign_to_shards(
    fingerprints: DataFrame, sample: np.ndarray, reach: int
) -> DataFrame:
    """Return one row per fingerprint and shard it belongs to. Shards are keyed by ``half`` and ``leaf``."""
    trees = [vars(Router.grow(_extract_half(sample, half), reach)) for half in (0, 1)]
    broadcast_trees = fingerprints.sparkSession.sparkContext.broadcast(trees)

    def route_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            values = batch["fingerprint"].to_numpy()
            for half, tree in enumerate(broadcast_trees.value):
                point_idx, leaf_idx = map(
                    np.concatenate,
                    zip(
                        *Router(**tree).route(_extract_half(values, half)), strict=True
                    ),
                )
                yield pa.record_batch(
                    {
                        "half": np.full_like(leaf_idx, half),
                        "leaf": leaf_idx,
                        "fingerprint": values[point_idx],
                    }
                )

    return fingerprints.mapInArrow(
        route_partition, "half int, leaf int, fingerprint bigint"
    )


def _assign_tile_tasks(sharded_df: DataFrame, tile_size: int) -> DataFrame:
    """Add a ``task`` id within each shard. Oversized shards are split into tiles, with one task per pair of tiles."""
    tile_counts = sharded_df.groupBy("half", "leaf").agg(
        F.ceil(F.count("*") / tile_size).alias("tiles")
    )
    oversized_shards = stage(tile_counts.filter(F.col("tiles") > 2))
    tile = F.pmod(F.xxhash64("fingerprint"), "tiles")
    all_tiles = F.sequence(F.lit(0), F.col("tiles") - 1)
    tiled_df = left_join_lookup(
        sharded_df, oversized_shards, ["half", "leaf"], "fingerprint"
    )
    tiled_df = tiled_df.withColumn(
        "other", F.explode_outer(F.array_remove(all_tiles, tile))
    )
    task = F.least(tile, "other") * F.col("tiles") + F.greatest(tile, "other")
    return tiled_df.select(
        "half", "leaf", F.coalesce(task, F.lit(0)).alias("task"), "fingerprint"
    )


def find_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int,
    shard_size: int = SHARD_SIZE,
    max_sample: int = MAX_SAMPLE,
) -> DataFrame:
    """Return ``(left, right)`` edges with the same connected components as all pairs within ``max_distance`` bits.

    ``fingerprints`` must have a single ``fingerprint`` column of distinct non-null values, and is scanned three times.
    Each task emits at most one edge per fingerprint, so the pairs in a dense cluster are never materialized. Shards
    target ``shard_size`` fingerprints, or fewer if needed to use all cores, and their boundaries come from a sample of
    up to about ``max_sample`` fingerprints.
    """
    if not 0 <= max_distance < 2 * _HALF_BITS:
        raise ValueError("max_distance must lie between 0 and 63")
    n_rows = max(fingerprints.count(), 1)
    n_cores = fingerprints.sparkSession.sparkContext.defaultParallelism
    shard_size = min(shard_size, max(n_rows // (8 * n_cores), _MIN_SHARD_SIZE))
    sample = fingerprints.filter(
        uniform("fingerprint")
        < min(_SAMPLE_PER_SHARD / shard_size, max_sample / n_rows)
    )
    sharded_df = stage(
        _assign_to_shards(
            fingerprints,
            np.sort(sample.toArrow()["fingerprint"].to_numpy()),
            max_distance // 2,
        )
    )

    def find_shard_edges(shard: pa.Table) -> pa.Table:
        values = np.sort(shard["fingerprint"].to_numpy())
        roots = values[search_shard(values, shard["half"][0].as_py(), max_distance)]
        return pa.table(
            {"left": roots[roots != values], "right": values[roots != values]}
        )

    task_keys = ["half", "leaf", "task"]
    shards = spread(_assign_tile_tasks(sharded_df, shard_size), *task_keys).groupBy(
        *task_keys
    )
    return shards.applyInArrow(find_shard_edges, "left bigint, right bigint").distinct()
