"""Near-duplicate vector detection with cross-polytope LSH (Andoni, Indyk, Laarhoven, Razenshteyn and Schmidt, 2015).

Each hash function applies a random rotation to a vector and returns the closest signed axis. Several
hashes are combined into the vector's primary bucket in a hash table. With multi-probing, a vector also
checks the next closest buckets, and is compared with every vector whose primary bucket it probes.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    exists,
    floor,
    forall,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
)

from tillhouse.llm.corpus import checkpoint_corpus
from tillhouse.llm.workers import (
    merge_roots,
    find_run_starts,
    ship_library,
    rebatch_by_group,
)
from tillhouse.operators.checkpoints import Checkpoint
from tillhouse.operators.graph import connected_components
from tillhouse.operators.joins import join_skewed, repeat_rows

# Each hash uses a fixed number of rotated axes, so its selectivity does not depend on the dimension.
AXES = 64
ROTATION_ROUNDS = 3
ROTATED_VALUES = 2**16

# Upper bound on the floating-point error in a cosine similarity.
ROUNDING_TOLERANCE = 1e-9

TILE_KEYS = ["table", "bucket", "low_stripe", "high_stripe"]


def hadamard(columns: np.ndarray) -> np.ndarray:
    """Apply the unnormalized Walsh-Hadamard transform to each column in place. The row count must be a power of two."""
    step = 1
    while step < len(columns):
        upper, lower = columns.reshape(-1, 2, step * columns.shape[1]).transpose(
            1, 0, 2
        )
        upper[:], lower[:] = upper + lower, upper - lower
        step *= 2
    return columns


@dataclass(frozen=True)
class CrossPolytopeIndex:
    """Multi-probe LSH index with ``tables`` hash tables of ``hashes`` hash functions each.

    A vector probes ``probes`` buckets per table, including its primary bucket. The defaults give over 99%
    recall at a cosine similarity of 0.98. Lower thresholds need fewer hashes or more tables.
    """

    tables: int = 6
    hashes: int = 3
    probes: int = 4
    seed: int = 0

    def __post_init__(self):
        if self.tables < 1 or not 1 <= self.hashes <= 4 or not 1 <= self.probes <= AXES:
            raise ValueError(
                f"An index needs a table, 1 to 4 hashes and 1 to {AXES} probes"
            )

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return the buckets to probe for each unit-length row and each table, primary bucket first."""
        padded_dim = max(AXES, 1 << (vectors.shape[1] - 1).bit_length())
        shape = self.tables, self.hashes, ROTATION_ROUNDS, padded_dim, 1
        signs = np.random.RandomState(self.seed).choice(np.float32([-1, 1]), shape)
        bucket_chunks = []
        for chunk in np.array_split(
            vectors, min(len(vectors), -(-len(vectors) * padded_dim // ROTATED_VALUES))
        ):
            columns = np.zeros((padded_dim, len(chunk)), np.float32)
            columns[: chunk.shape[1]] = chunk.T
            bucket_chunks.append(
                np.stack(
                    [self._probe(columns, table_signs) for table_signs in signs], axis=1
                )
            )
        return np.concatenate(bucket_chunks).astype(np.int32)

    def _probe(self, columns: np.ndarray, table_signs: np.ndarray) -> np.ndarray:
        """Return each vector's primary bucket, followed by the closest buckets that differ in one hash."""
        primary, deltas, costs = 0, [], []
        for hash_idx, hash_signs in enumerate(table_signs):
            rotated = columns
            for signs in hash_signs:
                rotated = hadamard(rotated * signs)
            rotated = rotated[:AXES].T
            axes = np.argsort(-np.abs(rotated), axis=1, kind="stable")[:, : self.probes]
            values = np.take_along_axis(rotated, axes, axis=1)
            digits = (2 * axes + (values < 0)) * (2 * AXES) ** hash_idx
            primary = primary + digits[:, :1]
            deltas.append(digits[:, 1:] - digits[:, :1])
            costs.append(np.abs(values[:, :1]) - np.abs(values[:, 1:]))
        best_probes = np.argsort(np.hstack(costs), axis=1, kind="stable")[
            :, : self.probes - 1
        ]
        return np.hstack(
            [
                primary,
                primary + np.take_along_axis(np.hstack(deltas), best_probes, axis=1),
            ]
        )


def near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.98,
    index: CrossPolytopeIndex = CrossPolytopeIndex(),
    stripe_size: int = 512,
) -> DataFrame:
    """Cluster near-duplicates and return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row.

    ``vectors`` must have ``vec_id``, ``embedding`` and ``label``. Two vectors with the same label are linked
    if they collide in ``index`` and their double-precision cosine similarity is at least ``min_cosine``.
    Exact duplicates are always linked. ``n_links`` counts direct links, ``component_id`` is the smallest id
    in the connected component, and ``kept`` marks the row with that id. In buckets with more than
    ``stripe_size`` vectors, links within a dense core are counted without pairwise comparisons, and the
    remaining comparisons are split across tasks.

    A row has no links if its id or label is null, or if its vector is null, empty, all zeros or contains a
    null or non-finite value. Vectors of different dimensions are never linked. Rows that share an id are
    treated as one, using the maximum (label, embedding) pair. Other columns are ignored, and empty input
    returns an empty result.
    """
    ship_library(vectors.sparkSession)
    input_df = vectors.select(col("vec_id").cast("long"), "label", "embedding")
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    valid_df = input_df.dropna().filter(
        is_finite & exists("embedding", lambda value: value != 0)
    )
    by_id = valid_df.groupBy("vec_id").agg(
        F.max(struct("label", "embedding")).alias("vector")
    )
    hash_udf = arrow_udf(
        lambda embeddings: _hash_vectors(index, embeddings),
        "digest binary, buckets array<int>",
    )
    with_hashes = by_id.withColumn("hashes", hash_udf("vector.embedding"))
    hashed = checkpoint_corpus(
        with_hashes.select("vec_id", "vector.*", "hashes.*")
    ).rows

    # Keep one representative per group of exact duplicates. Grouping by digest avoids shuffling the embeddings.
    by_digest = hashed.groupBy(
        "label", "digest", size("embedding").alias("length"), "buckets"
    )
    deduplicated = checkpoint_corpus(
        by_digest.agg(F.min("vec_id").alias("id"), count("*").alias("copies"))
    ).rows
    vector_lookup = hashed.select(col("vec_id").alias("id"), "embedding", "buckets")
    members = _bucket_members(deduplicated, index)
    cores = _find_dense_cores(
        members.rows.filter(col("size") > stripe_size), vector_lookup, min_cosine
    )
    partial_links = checkpoint_corpus(
        _assign_tiles(members, cores, vector_lookup, stripe_size)
        .repartition(*TILE_KEYS)
        .sortWithinPartitions(*TILE_KEYS, "id")
        .mapInArrow(
            partial(_search_tiles, index, min_cosine), "id long, links long, root long"
        )
    ).rows.unionByName(cores.rows)
    link_counts = partial_links.groupBy("id").agg(F.sum("links").alias("links"))
    components = connected_components(
        link_counts.select("id"), partial_links.select("id", "root").toDF("src", "dst")
    )

    groups = deduplicated.select("label", "digest", "id", "copies").join(
        link_counts.join(components, "id"), "id", "left"
    )
    results = join_skewed(
        hashed.select("vec_id", "label", "digest"), groups, ["label", "digest"]
    )
    component_id = coalesce("component", "id", "vec_id")
    return (
        input_df.select("vec_id")
        .join(results, "vec_id", "left")
        .select(
            "vec_id",
            (coalesce("links", lit(0)) + coalesce("copies", lit(1)) - 1).alias(
                "n_links"
            ),
            component_id.alias("component_id"),
            component_id.eqNullSafe(col("vec_id")).alias("kept"),
        )
    )


def _normalize_rows(embeddings: pa.ListArray) -> np.ndarray:
    """Return vectors of equal dimension as L2-normalized rows, rescaling first to avoid overflow and underflow."""
    matrix = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _hash_vectors(index: CrossPolytopeIndex, embeddings: pa.ListArray) -> pa.Array:
    """Return a ``digest`` of each vector's exact values and its LSH ``buckets``, ordered by table."""
    dims = embeddings.value_lengths().to_numpy()
    buckets = np.empty((len(embeddings), index.tables, index.probes), np.int32)
    for dim in np.unique(dims):
        buckets[dims == dim] = index.buckets(
            _normalize_rows(embeddings.filter(dims == dim))
        )
    bucket_lists = pa.ListArray.from_arrays(
        np.arange(len(embeddings) + 1) * index.tables * index.probes, buckets.ravel()
    )
    digests = [
        blake2b(vector.values.to_numpy(), digest_size=16).digest()
        for vector in embeddings
    ]
    return pa.StructArray.from_arrays(
        [pa.array(digests, pa.binary()), bucket_lists], ["digest", "buckets"]
    )


def _cosines(left: pa.ListArray, right: pa.ListArray) -> pa.Array:
    dims = left.value_lengths().to_numpy()
    cosines = np.empty(len(left))
    for mask in (dims == dim for dim in np.unique(dims)):
        cosines[mask] = (
            _normalize_rows(left.filter(mask)) * _normalize_rows(right.filter(mask))
        ).sum(axis=1)
    return pa.array(cosines)


def _bucket_members(deduplicated: DataFrame, index: CrossPolytopeIndex) -> Checkpoint:
    """Return a row per ``id`` and probed bucket, skipping buckets with no candidate pairs to reduce the shuffle."""
    probes = deduplicated.select(
        "*", posexplode("buckets").alias("probe", "code")
    ).withColumns(
        {
            "table": floor(col("probe") / index.probes),
            "at_home": col("probe") % index.probes == 0,
        }
    )
    # Identify a bucket by its smallest primary member id. This is unique within a table, where each vector
    # has only one primary bucket.
    bucket_keys = ["label", "length", "table", "code"]
    bucket_aggs = F.min(when(col("at_home"), col("id"))).alias("bucket"), count(
        "*"
    ).alias("size")
    buckets = checkpoint_corpus(
        probes.groupBy(bucket_keys)
        .agg(*bucket_aggs)
        .filter(col("bucket").isNotNull() & (col("size") > 1))
    )
    return checkpoint_corpus(
        probes.join(buckets.lookup(), bucket_keys).select(
            "id", "copies", "table", "bucket", "at_home", "size"
        )
    )


def _find_dense_cores(
    large_bucket_members: DataFrame, vectors: DataFrame, min_cosine: float
) -> Checkpoint:
    """Find dense cores in large buckets and return each member's in-core ``links`` count and ``root``.

    A core consists of the vectors within half the threshold angle of a leader, so by the triangle inequality
    they are all linked to each other. A vector's leader is the smallest primary member id of its largest
    bucket, so a cluster of near-duplicates uses the same leader across all its buckets.
    """
    leader = max_by("bucket", struct("size", "bucket")).alias("leader")
    assignments = checkpoint_corpus(
        large_bucket_members.groupBy("id", "copies").agg(leader)
    )
    leaders = vectors.select(
        col("id").alias("leader"), col("embedding").alias("leading")
    ).join(assignments.lookup(assignments.rows.select("leader").distinct()), "leader")
    pairs = join_skewed(vectors.join(assignments.lookup(), "id"), leaders, ["leader"])
    cosine = arrow_udf(lambda left, right: _cosines(left, right), "double")(
        "embedding", "leading"
    )
    core_members = checkpoint_corpus(
        pairs.filter(
            cosine > math.sqrt((1 + min_cosine) / 2) + ROUNDING_TOLERANCE
        ).select("id", "copies", "leader")
    )

    totals = core_members.rows.groupBy("leader").agg(
        F.min("id").alias("root"), F.sum("copies").alias("total")
    )
    link_count = (col("total") - col("copies")).alias("links")
    return checkpoint_corpus(
        join_skewed(core_members.rows, core_members.lookup(totals), ["leader"]).select(
            "id", link_count, "root"
        )
    )


def _assign_tiles(
    members: Checkpoint, cores: Checkpoint, vectors: DataFrame, stripe_size: int
) -> DataFrame:
    """Replicate each member's vector to every tile (identified by ``TILE_KEYS``) in which it must be compared.

    Each bucket is split into stripes, with the stripes of its largest ``core`` numbered last. Every pair of
    stripes forms a tile, unless both belong to that core.
    """
    with_roots = members.rows.join(cores.lookup(cores.rows.drop("links")), "id", "left")
    core_counts = (
        with_roots.dropna(subset="root").groupBy("table", "bucket", "root").count()
    )
    largest_cores = core_counts.groupBy("table", "bucket").agg(
        F.max(struct("count", "root")).alias("largest")
    )

    core_size = coalesce("largest.count", lit(0))
    is_in_core = col("root") == col("largest.root")
    core_stripes = ceil(core_size / stripe_size)
    other_stripes = ceil((col("size") - core_size) / stripe_size)
    id_hash = xxhash64("id")
    stripe = when(is_in_core, other_stripes + pmod(id_hash, core_stripes)).otherwise(
        pmod(id_hash, other_stripes)
    )
    striped = join_skewed(
        with_roots, cores.lookup(largest_cores), ["table", "bucket"], "left"
    ).select(
        *("id", "copies", "table", "bucket", "at_home"),
        coalesce("root", "id").alias("core"),
        stripe.alias("stripe"),
        when(is_in_core, other_stripes)
        .otherwise(other_stripes + core_stripes)
        .alias("partners"),
    )
    candidates = vectors.join(members.lookup(striped.filter(col("partners") > 0)), "id")
    tile_columns = {
        "low_stripe": least("stripe", "partner"),
        "high_stripe": greatest("stripe", "partner"),
    }
    return (
        repeat_rows(candidates, "partners", "partner")
        .withColumns(tile_columns)
        .drop("partners", "partner")
    )


def _search_tiles(
    index: CrossPolytopeIndex, min_cosine: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield, per tile, each linked vector's link count (including duplicates) and the smallest id connected to it."""
    for batch in rebatch_by_group(batches, TILE_KEYS):
        ids = batch["id"].to_numpy()
        copies = batch["copies"].to_numpy()
        link_counts = np.zeros(len(batch), np.int64)
        roots = np.zeros(len(batch), np.int64)
        starts = find_run_starts(*(batch[name].to_numpy() for name in TILE_KEYS))
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            left, right = _linked_pairs(batch[start:end], index, min_cosine)
            if len(left):
                np.add.at(link_counts, start + left, copies[start + right])
                np.add.at(link_counts, start + right, copies[start + left])
                merge_roots(root_offsets := np.arange(end - start), left, right)
                roots[start:end] = ids[start + root_offsets]
        yield pa.record_batch({"id": ids, "links": link_counts, "root": roots}).filter(
            link_counts > 0
        )


def _linked_pairs(
    tile: pa.RecordBatch, index: CrossPolytopeIndex, min_cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of the linked pairs assigned to this tile. Rows must be sorted by ascending id.

    A pair can collide in several tables and in either vector's primary bucket. To avoid double counting, it
    is assigned to the first such table, and to the lower id's primary bucket if it collides there. Pairs
    within a core are skipped because they have already been counted.
    """
    unit_vectors = _normalize_rows(tile["embedding"])
    primary_rows = np.flatnonzero(tile["at_home"].to_numpy(zero_copy_only=False))
    left, right = np.nonzero(unit_vectors[primary_rows] @ unit_vectors.T >= min_cosine)
    left = primary_rows[left]
    is_cross_stripe = tile["low_stripe"][0] != tile["high_stripe"][0]
    for group_ids in (
        tile[name].to_numpy()
        for name in (["core", "stripe"] if is_cross_stripe else ["core"])
    ):
        left, right = np.compress(
            group_ids[left] != group_ids[right], [left, right], axis=1
        )

    buckets = (
        tile["buckets"]
        .flatten()
        .to_numpy()
        .reshape(len(tile), index.tables, index.probes)
    )
    tile_table = tile["table"][0].as_py()
    for table in range(tile_table + 1):
        in_right_bucket = (buckets[left, table] == buckets[right, table, :1]).any(
            axis=1
        )
        in_left_bucket = (buckets[right, table] == buckets[left, table, :1]).any(axis=1)
        counted_elsewhere = (
            in_right_bucket & (right < left)
            if table == tile_table
            else in_right_bucket | in_left_bucket
        )
        left = left[~counted_elsewhere]
        right = right[~counted_elsewhere]
    return left, right
