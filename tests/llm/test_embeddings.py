import numpy as np
import pytest

from tests.llm.support import reference_components, sorted_rows, read_rows, table
from tillhouse.llm import queries
from tillhouse.llm.embeddings import (
    CrossPolytopeIndex,
    hadamard,
    near_duplicate_vectors,
)

SCHEMA = "vec_id long, embedding array<double>, label int"


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def vectors_at_cosine(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """For each unit vector, return a random unit vector with exactly the given cosine similarity to it."""
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = normalize_rows(
        orthogonal - (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def outcome(ids: list[int], adjacency: np.ndarray) -> list[tuple]:
    """Build the expected output rows from ascending ``ids`` and their adjacency matrix."""
    np.fill_diagonal(adjacency, False)
    roots = reference_components(len(ids), np.argwhere(adjacency).tolist())
    return sorted_rows(
        (ids[n], int(adjacency[n].sum()), ids[root], n == root)
        for n, root in enumerate(roots)
    )


def test_fast_hadamard_transform_matches_matrix_product():
    matrix = np.array(
        [
            [(-1) ** (row & column).bit_count() for column in range(16)]
            for row in range(16)
        ]
    )
    columns = np.random.default_rng(0).normal(size=(16, 3))
    assert np.allclose(hadamard(columns.copy()), matrix @ columns)


@pytest.mark.parametrize("dimensions", [3, 64, 300])
def test_recall_at_similarity_threshold(dimensions):
    rng = np.random.default_rng(dimensions)
    vectors = normalize_rows(rng.normal(size=(1500, dimensions)))
    left_buckets, right_buckets = (
        CrossPolytopeIndex().buckets(side)
        for side in (vectors, vectors_at_cosine(vectors, 0.98, rng))
    )
    assert (
        (left_buckets == right_buckets[:, :, :1])
        | (right_buckets == left_buckets[:, :, :1])
    ).any(axis=(1, 2)).mean() > 0.99


@pytest.mark.parametrize("stripe_size", [512, 25])
def test_counts_each_edge_once_in_clusters_chains_and_duplicates(spark, stripe_size):
    rng = np.random.default_rng(1)
    chain = [normalize_rows(rng.normal(size=(20, 32)))]
    for cosine in (0.985, 0.99, 0.975, 0.981):
        chain.append(vectors_at_cosine(chain[-1], cosine, rng))
    cluster = vectors_at_cosine(np.repeat(chain[0][:1], 150, axis=0), 0.99, rng)
    dense_clusters = [
        vectors_at_cosine(np.repeat(centers[:1], 80, axis=0), 0.9977, rng)
        for centers in chain[:2]
    ]
    vectors = rng.permutation(
        np.vstack(
            [
                *chain,
                *dense_clusters,
                cluster,
                cluster[:30],
                cluster[:5],
                4 * cluster[:5],
            ]
        )
    )
    labels = rng.random(len(vectors)) < 0.1

    buckets = CrossPolytopeIndex().buckets(normalize_rows(vectors))
    is_candidate = (buckets[:, None, :, :1] == buckets).any(axis=(2, 3))
    is_similar = (normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.98) & (
        labels[:, None] == labels
    )
    assert (is_candidate | is_candidate.T)[is_similar].mean() > 0.99
    ids = list(range(len(vectors)))
    embeddings = table(
        spark, zip(ids, vectors.tolist(), labels.astype(int).tolist()), SCHEMA
    )
    actual = near_duplicate_vectors(embeddings, stripe_size=stripe_size).collect()
    assert sorted_rows(actual) == outcome(
        ids, is_similar & (is_candidate | is_candidate.T)
    )


def test_counts_dense_cluster_edges_without_materializing_all_pairs(spark):
    noisy_embedding = "transform(sequence(1, 16), axis -> sin(axis) + xxhash64(id, axis) / 1e21) AS embedding"
    actual = near_duplicate_vectors(
        spark.range(32_000).selectExpr("id AS vec_id", noisy_embedding, "1 AS label")
    )
    assert sorted_rows(actual.groupBy("n_links", "component_id").count().collect()) == [
        (31_999, 0, 32_000)
    ]


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("-inf")],
    ]
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
        (None, [1.0, 2.0], 1),
        (22, [1.0, 2.0, 0.0], 1),
    ]
    singletons = [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows]
    rows += [
        (30, [1e300, 2e300], 1),
        (31, [1e-300, 2e-300], 1),
        (32, [1.0, 2.0], 1),
        (32, [1.0, 2.0], 1),
    ]
    connected = [
        (30, 2, 30, True),
        (31, 2, 30, False),
        (32, 2, 30, False),
        (32, 2, 30, False),
    ]
    assert sorted_rows(
        near_duplicate_vectors(table(spark, rows, SCHEMA)).collect()
    ) == sorted_rows(singletons + connected)


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_vectors(table(spark, [], SCHEMA)).collect() == []


def test_job_matches_brute_force(spark, medium_sample):
    ids, vectors, labels = zip(
        *sorted(read_rows(medium_sample, "embeddings", "vec_id", "embedding", "label"))
    )
    unit_vectors = normalize_rows(np.array(vectors))
    labels = np.array(labels)
    expected = outcome(
        ids, (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    )
    assert (
        sorted_rows(queries.embedding_groups(spark, medium_sample).collect())
        == expected
    )
