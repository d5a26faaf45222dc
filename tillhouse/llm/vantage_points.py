"""Exact Hamming-distance matching of 64-bit fingerprints using vantage-point trees (Yianilos, 1993).

Each node splits fingerprints by their Hamming distance from a vantage point. By the triangle inequality, if two
fingerprints are within ``reach`` of each other, their distances differ by at most ``reach``. Extending the inner
branch by that margin puts every close pair in a common branch, so no cross-branch comparisons are needed.

This overlap dominates the cost. A close pair has at most half of its differing bits in one of the two 32-bit
halves, so each half gets its own tree, which measures distance on that half and needs only half the overlap.

The upper levels of each tree are built from a sample and partition the fingerprints into shards. The lower
levels are built inside the task that searches a shard.
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, ceil, col, explode, lit, pmod, xxhash64

from tillhouse.llm.corpus import checkpoint_corpus
from tillhouse.llm.workers import merge_roots, ship_library
from tillhouse.operators.checkpoints import Checkpoint
from tillhouse.operators.joins import repeat_rows, union_all

HALVES = (0x00000000FFFFFFFF, 0xFFFFFFFF00000000)
ALL_BITS = 0xFFFFFFFFFFFFFFFF

LEAF_SIZE = 256

# Each node evaluates TRIED_VANTAGE_POINTS candidates on up to TRIAL_SIZE fingerprints. It remains a leaf
# unless a candidate reduces the fraction of pairs to compare below MAX_PAIRS_LEFT.
TRIED_VANTAGE_POINTS = 8
TRIAL_SIZE = 256
MAX_PAIRS_LEFT = 0.8

# Approximate sample size for splitting an oversized shard, and the sample size a branch must exceed to split again.
SAMPLE_SIZE = 4096
MIN_BRANCH_SAMPLE = 64
SHARDS_ROUTED_TOGETHER = 8


class VantagePointSplit(NamedTuple):
    vantage_point: np.uint64
    mask: np.uint64
    radius: int
    reach: int

    def branches(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Split ``points`` into the inner branch, including the overlap, and the outer branch."""
        distances = np.bitwise_count((points ^ self.vantage_point) & self.mask)
        return (
            points[distances <= self.radius + self.reach],
            points[distances > self.radius],
        )


def choose_split(
    points: np.ndarray, half: int, max_distance: int
) -> VantagePointSplit | None:
    """Return the split of sorted ``points``, on one half or all bits, that leaves the fewest pairs to compare."""
    sample = points[:: -(-len(points) // TRIAL_SIZE)]
    vantage_points = sample[:: -(-len(sample) // TRIED_VANTAGE_POINTS)]
    best_split, best_cost = None, MAX_PAIRS_LEFT
    for mask, reach in (
        (np.uint64(HALVES[half]), max_distance // 2),
        (np.uint64(ALL_BITS), max_distance),
    ):
        distances = np.bitwise_count((sample ^ vantage_points[:, None]) & mask)
        bins = (distances + 65 * np.arange(len(vantage_points))[:, None]).ravel()
        cdf = np.bincount(bins, minlength=65 * len(vantage_points)).reshape(
            -1, 65
        ).cumsum(axis=1) / len(sample)
        costs = cdf[:, reach:] ** 2 + (1 - cdf[:, : 65 - reach]) ** 2
        index, radius = divmod(int(costs.argmin()), 65 - reach)
        if costs[index, radius] < best_cost:
            best_split = VantagePointSplit(vantage_points[index], mask, radius, reach)
            best_cost = costs[index, radius]
    return best_split


def find_close_pairs(
    points: np.ndarray, half: int, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of pairs from sorted, distinct ``points`` that differ in at most ``max_distance`` bits.

    Every such pair with at most ``max_distance // 2`` differing bits in ``half`` is yielded at least once.
    """
    stack = [points]
    while stack:
        node = stack.pop()
        if len(node) > LEAF_SIZE and (split := choose_split(node, half, max_distance)):
            stack.extend(split.branches(node))
            continue
        for start in range(0, len(node), LEAF_SIZE):
            remaining = node[start:]
            left, right = np.nonzero(
                np.bitwise_count(remaining[:LEAF_SIZE, None] ^ remaining)
                <= max_distance
            )
            if (is_ordered := left < right).any():
                yield remaining[left[is_ordered]], remaining[right[is_ordered]]


def build_fingerprint_edges(
    fingerprints: DataFrame, max_distance: int, shard_size: int = 2**15
) -> DataFrame:
    """Build ``src``, ``dst`` edges over distinct fingerprints with the same connected components as the close pairs.

    Each shard holds at most ``shard_size`` fingerprints and reduces its pairs to at most one edge per fingerprint,
    so a task never emits every pair in a dense cluster of near-duplicates.
    """
    if not 0 <= max_distance < 32 or shard_size < 16:
        raise ValueError(
            "max_distance must be from 0 to 31, and shard_size at least 16"
        )
    ship_library(fingerprints.sparkSession)
    half = explode(array(lit(0), lit(1)).cast("array<long>")).alias("half")
    pending = fingerprints.select(
        half, lit(0).cast("long").alias("shard"), "fingerprint"
    )
    finished = []
    while (
        oversized := checkpoint_corpus(
            pending.groupBy("half", "shard").count().filter(col("count") > shard_size)
        )
    ).count:
        finished.append(
            pending.join(oversized.lookup(), ["half", "shard"], "left_anti")
        )
        pending = checkpoint_corpus(
            _split_shards(pending, oversized, max_distance, shard_size)
        ).rows

    def build_shard_edges(key: tuple, table: pa.Table) -> pa.Table:
        points = np.unique(table["fingerprint"].to_numpy().view(np.uint64))
        roots = np.arange(len(points))
        for left, right in find_close_pairs(points, key[0].as_py(), max_distance):
            merge_roots(
                roots, np.searchsorted(points, left), np.searchsorted(points, right)
            )
        signed = points.view(np.int64)
        return pa.table({"src": signed, "dst": signed[roots]}).filter(
            signed != signed[roots]
        )

    return (
        union_all([*finished, pending])
        .groupBy("half", "shard")
        .applyInArrow(build_shard_edges, "src long, dst long")
    )


def _split_shards(
    points: DataFrame, oversized: Checkpoint, max_distance: int, shard_size: int
) -> DataFrame:
    """Split the ``oversized`` shards into smaller ones.

    Each shard is salted across multiple tasks. All of them receive the same sample and so derive the same splits.
    """
    num_salts = ceil(col("count") / (SHARDS_ROUTED_TOGETHER * shard_size))
    sized = points.join(oversized.lookup(), ["half", "shard"]).withColumn(
        "salts", num_salts
    )
    row_hash = xxhash64("fingerprint", "shard")
    samples = repeat_rows(
        sized.filter(pmod(row_hash, "count") < SAMPLE_SIZE), "salts", "salt"
    )
    salted = sized.withColumns(
        {"salt": pmod(row_hash, "salts"), "draw": xxhash64(row_hash)}
    )

    def assign_shards(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        half, shard, count, _ = (value.as_py() for value in key)
        table = pa.Table.from_batches(batches)
        fingerprints = table["fingerprint"].to_numpy().view(np.uint64)
        is_sample = table["draw"].is_null().to_numpy()
        sample = np.sort(fingerprints[is_sample])
        local_points = fingerprints[~is_sample]
        split_fn = partial(choose_split, half=half, max_distance=max_distance)
        if split_fn(sample):
            parts = _partition_points(
                local_points,
                sample,
                split_fn,
                max(MIN_BRANCH_SAMPLE, len(sample) * shard_size / 2 / count),
                "",
            )
        else:
            parts = _tile(
                local_points,
                table["draw"].drop_null().to_numpy(),
                stripes=-(-4 * count // shard_size),
            )
        for name, part in parts:
            child_shard = xxhash.xxh64_intdigest(name.encode(), shard) >> 1
            columns = (
                np.full(len(part), half),
                np.full(len(part), child_shard),
                part.view(np.int64),
            )
            yield pa.record_batch(list(columns), names=["half", "shard", "fingerprint"])

    groups = salted.unionByName(samples, allowMissingColumns=True).groupBy(
        "half", "shard", "count", "salt"
    )
    return groups.applyInArrow(assign_shards, "half long, shard long, fingerprint long")


def _partition_points(
    points: np.ndarray,
    sample: np.ndarray,
    split_fn: Callable,
    max_leaf_samples: float,
    path: str,
) -> Iterator[tuple]:
    """Yield ``(path, points)`` per leaf, splitting until a branch has at most ``max_leaf_samples`` sample points."""
    split = split_fn(sample) if len(sample) > max_leaf_samples or not path else None
    if split is None:
        yield path, points
        return
    for side, branch, branch_sample in zip(
        "io", split.branches(points), split.branches(sample)
    ):
        yield from _partition_points(
            branch, branch_sample, split_fn, max_leaf_samples, path + side
        )


def _tile(points: np.ndarray, hashes: np.ndarray, stripes: int) -> Iterator[tuple]:
    """Hash points too dense to split into stripes, with one shard per stripe pair so that all pairs are compared."""
    for stripe in np.unique(hashes % stripes).tolist():
        members = points[hashes % stripes == stripe]
        for other in (*range(stripe), *range(stripe + 1, stripes)):
            yield f"{min(stripe, other)}-{max(stripe, other)}", members
