"""Check pair counts and set similarity against brute force, focusing on large baskets and oversized buckets."""

import random
from collections import Counter
from fractions import Fraction
from itertools import permutations
from unittest.mock import patch

import pytest
from pyspark.sql.functions import col, explode

from tests.support import assert_same_rows, collect_rows
from tillhouse.analytics.products import common_pairs
from tillhouse.operators import checkpoints, cooccurrence, similarity
from tillhouse.operators.cooccurrence import PairCounter


def mixed_baskets(seed: int) -> list[list[int]]:
    """Generate short baskets of common items and long baskets (one duplicated) that also contain rare items."""
    rng = random.Random(seed)
    short_baskets = [rng.sample(range(15), rng.randrange(4)) for _ in range(120)]
    long_baskets = [
        rng.sample(range(60), rng.choice([5, 9, 20, 45]))
        for _ in range(rng.randrange(2, 14))
    ]
    return [
        sorted(items)
        for items in (*short_baskets, *long_baskets, long_baskets[0], [70, 71], [72])
    ]


@pytest.fixture
def counter_of(spark, monkeypatch):
    """Return a PairCounter factory, with thresholds lowered to exercise the short, long and giant basket paths."""
    for name, value in {
        "SHORT_BASKET": 3,
        "GIANT_BASKET": 60,
        "ITEMS_PER_SALT": 4,
    }.items():
        monkeypatch.setattr(cooccurrence, name, value)

    def make_counter(baskets: list[list[int]]) -> PairCounter:
        rows = [
            (order, item)
            for order, items in enumerate(baskets)
            for item in [*items, *items, None]
        ]
        return PairCounter(
            spark.createDataFrame(rows, "order_id int, product_id bigint"),
            "order_id",
            "product_id",
        )

    return make_counter


@pytest.mark.parametrize(
    "seed, min_count, min_support, min_confidence",
    [
        (1, 1, 0, 0),
        (2, 2, 0, 0),
        (3, 3, 0, Fraction(1, 5)),
        (5, 2, Fraction(1, 30), 0),
        (6, 2, 0, Fraction(1, 2)),
    ],
)
def test_frequent_pairs_match_brute_force(
    counter_of, seed, min_count, min_support, min_confidence
):
    baskets = mixed_baskets(seed)
    item_counts = Counter(item for items in baskets for item in items)
    expected = [
        (
            a,
            b,
            count,
            count / item_counts[a],
            count * len(baskets) / (item_counts[a] * item_counts[b]),
        )
        for (a, b), count in Counter(
            pair for items in baskets for pair in permutations(items, 2)
        ).items()
        if count
        >= max(min_count, min_support * len(baskets), min_confidence * item_counts[a])
    ]
    pairs = counter_of(baskets).frequent_pairs(min_count, min_support, min_confidence)
    assert expected
    assert_same_rows(
        pairs.select(
            "antecedent", "consequent", "freq", "confidence", "lift"
        ).collect(),
        expected,
    )


@pytest.mark.parametrize("seed, limit", [(1, 5), (2, 5), (5, 1), (6, 3)])
def test_top_partners_match_brute_force(counter_of, seed, limit):
    baskets = mixed_baskets(seed)
    pair_counts = Counter(pair for items in baskets for pair in permutations(items, 2))
    expected = []
    for item in {a for a, _ in pair_counts}:
        ranked = sorted(
            (-count, b) for (a, b), count in pair_counts.items() if a == item
        )
        expected += [
            (item, position, b, -count)
            for position, (count, b) in enumerate(ranked[:limit], 1)
        ]
    actual = counter_of(baskets).top_partners(limit)
    assert_same_rows(
        actual.select("antecedent", "position", "consequent", "freq").collect(),
        expected,
    )


def test_top_partners_avoids_pair_explosion_for_giant_basket(spark):
    num_items = 100_000
    # Each item is in one two-item basket and in a basket of all items, which would expand to ten billion pairs.
    lines = spark.range(num_items).selectExpr(
        "explode(array(id div 2, -1)) AS order_id", "id"
    )
    partners = PairCounter(lines, "order_id", "id").top_partners(2)
    last_item_partners = partners.filter(col("antecedent") == num_items - 1).select(
        "position", "consequent", "freq"
    )
    assert collect_rows(last_item_partners) == [(1, num_items - 2, 2), (2, 0, 1)]


@pytest.mark.parametrize("crowd", [2, 32])
def test_similar_sets_have_no_false_positives_and_high_recall(
    spark, monkeypatch, crowd
):
    monkeypatch.setattr(similarity, "CROWD", crowd)
    rng = random.Random(4)
    sets = [{0, 1, 2, *rng.sample(range(3, 400), 4)} for _ in range(300)]
    sets += (
        [{500, 501, 502}] * 80 + [{600, 601, 700 + n} for n in range(80)] + [{1, 2}] * 3
    )
    for n in range(1, 60):
        # Add two sets that match only each other, with a Jaccard similarity of exactly 0.5.
        shared = set(range(1000 * n, 1000 * n + 2 * n))
        sets += [
            shared | set(range(1000 * n + start, 1000 * n + start + n))
            for start in (300, 600)
        ]
    rows = [(key, item) for key, items in enumerate(sets) for item in [*items, None]]
    members = spark.createDataFrame(rows * 2, "k int, i int")
    actual = similarity.find_similar_sets(members, "k", "i", 0.5, min_size=3).collect()

    def jaccard(a: int, b: int) -> float:
        return len(sets[a] & sets[b]) / len(sets[a] | sets[b])

    eligible_keys = [key for key, items in enumerate(sets) if len(items) >= 3]
    expected_keys = {
        a for a, b in permutations(eligible_keys, 2) if jaccard(a, b) >= 0.5
    }
    for key, other_key, shared, score in actual:
        assert key != other_key and {key, other_key} <= expected_keys
        assert (shared, score) == (
            len(sets[key] & sets[other_key]),
            jaccard(key, other_key),
        ) and score >= 0.5
    assert len({row.id for row in actual}) == len(actual) >= 0.95 * len(expected_keys)


def test_similar_sets_avoid_pair_explosion_on_high_frequency_items(spark):
    # Every set has the same three items plus three others. Only the last two sets share a fourth item.
    items_expr = "array(0, 1, 2, 10 * least(id, 29998) + 3, 10 * id + 4, 10 * id + 5)"
    members = spark.range(30_000).selectExpr("id AS k", f"explode({items_expr}) AS i")
    actual = similarity.find_similar_sets(members, "k", "i", 0.5)
    assert collect_rows(actual) == [(29_998, 29_999, 4, 0.5), (29_999, 29_998, 4, 0.5)]


def test_large_sets_in_oversized_buckets_are_pruned_before_pair_shuffle(
    spark, monkeypatch
):
    monkeypatch.setattr(similarity, "CROWD", 0)
    rng = random.Random(7)
    sets = [(key, rng.sample(range(1500), 90)) for key in range(400)]
    members = spark.createDataFrame(sets, "k int, items array<int>").select(
        "k", explode("items").alias("i")
    )
    with patch.object(
        similarity, "_verified", wraps=similarity._verified
    ) as verify_spy:
        assert similarity.find_similar_sets(members, "k", "i", 0.5).isEmpty()
    assert verify_spy.call_args.args[0].count() <= 20 * len(sets)


@pytest.mark.parametrize(
    "threshold, tile_side", [(Fraction(1, 2), 3), (Fraction(3, 10), 1000)]
)
def test_oversized_bucket_search_has_no_false_negatives(
    spark, monkeypatch, threshold, tile_side
):
    monkeypatch.setattr(similarity, "TILE_SIDE", tile_side)
    rng = random.Random(8)
    sets = [set(rng.sample(range(24), rng.randint(1, 16))) for _ in range(200)]
    rows = [(key, sorted(items), len(items)) for key, items in enumerate(sets)]
    df = spark.createDataFrame(rows, "id int, items array<int>, size int")
    matched = df.filter("id % 2 = 0").selectExpr("id", "size AS shared")
    candidates = similarity._search_oversized_buckets(
        df, matched, checkpoints.checkpoint(df), threshold, ["word_0", "word_1"]
    )
    assert collect_rows(
        similarity._verified(candidates, df, threshold).select("id", "other_id")
    ) == [
        (a, b)
        for a, b in permutations(range(len(sets)), 2)
        if (a % 2 or b % 2)
        and len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
    ]


def test_common_pairs_with_broadcast_disabled(spark, monkeypatch):
    lines = spark.range(600).selectExpr(
        "id AS order_id", "explode(array(id % 2, 2 + id % 3, 10 + id)) AS product_id"
    )
    monkeypatch.setattr(checkpoints, "BROADCAST_ROWS", -1)
    assert collect_rows(common_pairs(lines, 0.01)) == [
        (a, b, 100, 600) for a in (0, 1) for b in (2, 3, 4)
    ]
