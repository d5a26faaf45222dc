import random
import re

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    reference_components,
    documents,
    sorted_rows,
    edge_case_rows,
    random_text,
    read_rows,
    table,
)
from tillhouse.llm import queries, vantage_points
from tillhouse.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    near_duplicate_groups,
)


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [words[n : n + 3] for n in range(max(len(words) - 2, bool(words)))]
    hashes = np.array(
        [
            xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42)
            for shingle in shingles
        ],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def reference_close_pairs(points: np.ndarray, max_distance: int = 3) -> list[list[int]]:
    return np.argwhere(
        np.triu(np.bitwise_count(points[:, None] ^ points) <= max_distance, 1)
    ).tolist()


def reference_groups(rows: list[tuple]) -> list[tuple]:
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    roots = reference_components(
        len(rows), reference_close_pairs(np.array(fingerprints, np.uint64))
    )
    ids = {
        root: [
            row[0]
            for row, row_root in zip(rows, roots)
            if row_root == root and row[0] is not None
        ]
        for root in roots
    }
    return sorted_rows(
        (row[0], value, min(ids[root], default=None))
        for row, value, root in zip(rows, fingerprints, roots)
    )


def chains(seed: int, n_chains: int, length: int) -> set[int]:
    """Generate random walks that flip up to five bits per step, so only some steps are within the Hamming threshold."""
    rng, points = random.Random(seed), set()
    for _ in range(n_chains):
        point = rng.getrandbits(64)
        for _ in range(length):
            points.add(
                point := point
                ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
            )
    return points


@settings(max_examples=200)
@given(st.text("aB É\t\n\x0b\x1c\xa0", max_size=20))
def test_fingerprint_matches_reference(text):
    assert fingerprint(text) % 2**64 == reference_fingerprint(text)


@pytest.mark.parametrize("max_distance", [0, 1, 3, 6])
def test_close_pairs_from_both_vp_trees_match_brute_force(monkeypatch, max_distance):
    monkeypatch.setattr(vantage_points, "LEAF_SIZE", 32)
    points = np.array(sorted(chains(1, 400, 5) | set(range(128))), np.uint64)
    batches = [
        batch
        for half in (0, 1)
        for batch in vantage_points.find_close_pairs(points, half, max_distance)
    ]
    expected = {
        (points[left], points[right])
        for left, right in reference_close_pairs(points, max_distance)
    }
    assert {pair for batch in batches for pair in zip(*batch)} == expected


def test_split_prunes_significant_fraction_of_candidate_pairs():
    points = np.array(sorted(chains(2, 4000, 1)), np.uint64)
    inner, outer = vantage_points.choose_split(points, 0, 3).branches(points)
    assert len(inner) ** 2 + len(outer) ** 2 < 0.72 * len(points) ** 2


@pytest.mark.parametrize(
    ("points", "shard_size"),
    [
        (chains(3, 500, 6), 300),
        (
            {
                1 << a | 1 << b | 1 << 63
                for a in range(0, 60, 3)
                for b in range(1, 60, 3)
            },
            150,
        ),
    ],
    ids=["chains", "crowd"],
)
def test_sharding_preserves_connected_components(spark, points, shard_size):
    unsigned = np.array(sorted(points), np.uint64)
    node_ids = {value: n for n, value in enumerate(unsigned.view(np.int64).tolist())}
    edges = vantage_points.build_fingerprint_edges(
        table(spark, zip(node_ids), "fingerprint long"), 3, shard_size
    ).collect()
    actual = reference_components(
        len(points), ((node_ids[src], node_ids[dst]) for src, dst in edges)
    )
    assert actual == reference_components(len(points), reference_close_pairs(unsigned))


def test_groups_edge_case_rows_and_keeps_one_row_per_group(spark):
    original = random_text(1, 3000)
    rows = [
        (9, original),
        (4, original + " end"),
        (7, original.replace("a", "A")),
        (None, original),
        *edge_case_rows(20),
    ]
    expected = reference_groups(rows)
    actual = near_duplicate_groups(documents(spark, rows)).collect()
    assert (
        sorted_rows((doc_id, value % 2**64, group) for doc_id, value, group in actual)
        == expected
    )
    assert {group for doc_id, _, group in expected if doc_id in (4, 7, 9)} == {4}

    deduplicated = drop_near_duplicates(documents(spark, rows))
    assert deduplicated.columns == documents(spark, rows).columns
    assert sorted_rows(deduplicated.select("doc_id").collect()) == sorted_rows(
        zip([4, 20, 23, 24, 25, 26, 26, None])
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []


def test_job_matches_brute_force(spark, medium_sample):
    expected = reference_groups(read_rows(medium_sample, "documents", "doc_id", "text"))
    actual = queries.simhash_groups(spark, medium_sample).collect()
    assert sorted_rows(actual) == sorted_rows(
        (doc_id, f"{value:016x}", group) for doc_id, value, group in expected
    )
