"""Tests for baskets, itemsets, association rules and sequences against hand-computed and brute-force results."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.fpm import FPGrowth
from pyspark.sql.functions import lit, sort_array

from tests.support import assert_same_rows, collect_rows
from tillhouse.analytics.baskets import analyze_baskets
from tillhouse.operators import itemsets, rules
from tillhouse.operators.maximal_itemsets import maximal_itemsets
from tillhouse.operators.sequences import mine_frequent_sequences

TEN_ORDERS = ["AABC", "ABC", "ABCD", "AB", "AD", "BD", "C", "D", "CD", "E"]

# Each event is (customer, visit, category).
EVENTS = st.tuples(
    st.integers(0, 4), st.integers(0, 5), st.sampled_from([None, *"abc"])
)


def make_order_lines(spark, orders):
    lines = [
        (order_id, item) for order_id, items in enumerate(orders) for item in items
    ]
    return spark.createDataFrame(lines, "order_id bigint, category_name string")


def collect_rule_metrics(rules_df):
    return {
        ("".join(rule.antecedents), "".join(rule.consequents)): (
            rule.support,
            rule.confidence,
            rule.lift,
        )
        for rule in rules_df.collect()
    }


def test_basket_analysis_matches_hand_computed_values(spark):
    analysis = analyze_baskets(make_order_lines(spark, TEN_ORDERS))
    counts = {"".join(row["items"]): row.freq for row in analysis.itemsets.collect()}
    assert counts == dict(A=5, B=5, C=5, D=5, AB=4, AC=3, BC=3, ABC=3, AD=2, BD=2, CD=2)
    metrics = collect_rule_metrics(analysis.rules)
    assert len(metrics) == 18
    assert metrics["A", "B"] == (0.4, 0.8, 1.6)
    assert metrics["C", "D"] == (0.2, 0.4, 0.8)
    assert metrics["AB", "C"] == (0.3, 0.75, 1.5)
    assert metrics["A", "BC"] == (0.3, 0.6, 2.0)
    assert analysis.graph.edges.count() == 12
    assert collect_rows(analysis.graph.vertices) == [
        ("A",),
        ("A, B",),
        ("A, C",),
        ("B",),
        ("B, C",),
        ("C",),
    ]
    descriptions = {
        row.description for row in rules.describe_rules(analysis.rules).collect()
    }
    assert "A, B → C (Support: 0.30, Confidence: 0.75, Lift: 1.50)" in descriptions


@pytest.mark.parametrize(
    "min_support, min_confidence, itemset_count, rule_count",
    [(0.2, 0.75, 11, 5), (0.5, 0.2, 4, 0), (0.6, 0.2, 0, 0)],
)
def test_thresholds_are_inclusive_and_allow_empty_output(
    spark, min_support, min_confidence, itemset_count, rule_count
):
    analysis = analyze_baskets(
        make_order_lines(spark, TEN_ORDERS), min_support, min_confidence
    )
    assert (analysis.itemsets.count(), analysis.rules.count()) == (
        itemset_count,
        rule_count,
    )


def test_independent_items_produce_no_graph_edges(spark):
    analysis = analyze_baskets(
        make_order_lines(spark, ["AB"] * 3 + ["A"] * 2 + ["B"] * 6 + ["C"] * 4)
    )
    assert collect_rule_metrics(analysis.rules)["A", "B"][2] == 1
    assert analysis.graph.edges.isEmpty()


def test_edges_with_identical_labels_deduplicate_to_strongest_rule(spark):
    orders = [["A, B", "C"]] * 2 + [["A", "B", "C"]] * 2 + [["A", "B"]] + [["D"]] * 5
    edges_df = analyze_baskets(make_order_lines(spark, orders)).graph.edges
    assert collect_rows(edges_df.filter("src = 'A, B' AND dst = 'C'")) == [
        ("A, B", "C", 2.5)
    ]


def test_validation_errors_name_the_invalid_input(spark):
    with pytest.raises(ValueError, match="category_name"):
        analyze_baskets(make_order_lines(spark, TEN_ORDERS).drop("category_name"))
    with pytest.raises(ValueError, match="min_support"):
        analyze_baskets(make_order_lines(spark, TEN_ORDERS), min_support=0)


def test_null_keys_are_dropped_and_null_items_yield_empty_basket(spark):
    df = spark.createDataFrame(
        [(None, "A"), (1, None), (2, "NA"), (2, "NA")],
        "order_id int, category_name string",
    )
    assert collect_rows(itemsets.collect_baskets(df)) == [(1, []), (2, ["NA"])]


def test_bitmask_and_set_aggregation_produce_same_baskets(spark):
    names = [f"item {n}" for n in range(60)] + ["Z", "\uffe0", "\U0001f600"]
    df = make_order_lines(spark, [names, names[::7], names[-1:] * 2, [None]])
    known_items = itemsets.collect_bitmask_items(df, "category_name")
    assert collect_rows(
        itemsets.collect_baskets(df, known_items=known_items)
    ) == collect_rows(itemsets.collect_baskets(df))
    with pytest.raises(Exception, match="not among the known items"):
        itemsets.collect_baskets(df, known_items=known_items[1:]).collect()
    assert (
        itemsets.collect_bitmask_items(
            make_order_lines(spark, [[*names, "one too many"]]), "category_name"
        )
        is None
    )


def test_one_hot_matrix_round_trips_with_dotted_and_colliding_item_names(
    spark, tmp_path
):
    baskets_df = itemsets.collect_baskets(
        make_order_lines(spark, [["a.b", "Locks"], ["locks", "ORDER_ID"]])
    )
    names = itemsets.vocabulary(baskets_df)
    (matrix_df,) = itemsets.one_hot_matrix(baskets_df, names)
    matrix_df.write.parquet(str(tmp_path / "matrix"))
    reloaded_df = spark.read.parquet(str(tmp_path / "matrix"))
    assert reloaded_df.columns == [
        "order_id",
        "Locks#1",
        "ORDER_ID#2",
        "a.b",
        "locks#4",
    ]
    assert collect_rows(reloaded_df) == [
        (0, True, False, True, False),
        (1, False, True, False, True),
    ]


def test_one_hot_encoding_handles_large_vocabulary(spark, monkeypatch):
    names = [f"name {n:05}" for n in range(12_000)]
    baskets_df = itemsets.collect_baskets(
        make_order_lines(spark, [names[:1], names[-2:], *zip(names)])
    )
    assert itemsets.vocabulary(baskets_df) == names
    flags = collect_rows(
        itemsets.one_hot_flags(baskets_df.filter("order_id < 2"), names)
    )
    assert flags == [(0, [True] + [False] * 11_999), (1, [False] * 11_998 + [True] * 2)]
    monkeypatch.setattr(itemsets, "MATRIX_COLUMNS", 2)
    assert [
        chunk.columns[1:] for chunk in itemsets.one_hot_matrix(baskets_df, names[:3])
    ] == [names[:2], names[2:3]]


@settings(max_examples=4)
@given(
    st.lists(st.frozensets(st.integers(0, 7)), min_size=12, max_size=25),
    st.integers(2, 4),
)
def test_maximal_itemsets_match_brute_force(spark, baskets, min_count):
    counts = Counter(
        frozenset(subset)
        for items in baskets
        for n in range(1, 9)
        for subset in combinations(items, n)
    )
    frequent = {items for items, count in counts.items() if count >= min_count}
    expected = [
        (sorted(items), counts[items])
        for items in frequent
        if not any(items < other for other in frequent)
    ]
    df = spark.createDataFrame(
        [(sorted(items),) for items in baskets], "items array<int>"
    )
    assert collect_rows(
        maximal_itemsets(df, 0.01, min_count).drop("support")
    ) == sorted(expected)


def test_maximal_itemsets_avoid_enumerating_all_subsets(spark):
    large_baskets = [list(range(45)), list(range(20, 70)), list(range(0, 70, 2))]
    df = spark.createDataFrame(
        [(items,) for items in large_baskets * 3], "items array<int>"
    )
    assert collect_rows(maximal_itemsets(df, 0.01, 3).drop("support")) == sorted(
        (items, 3) for items in large_baskets
    )


def test_levelwise_rule_generation_matches_full_enumeration(spark, monkeypatch):
    analysis = analyze_baskets(make_order_lines(spark, TEN_ORDERS), 0.1, 0.3)
    monkeypatch.setattr(rules, "WIDEST_SPLIT", 2)
    assert collect_rule_metrics(
        rules.association_rules(analysis.itemsets, 0.3)
    ) == collect_rule_metrics(analysis.rules)


def test_association_rules_handle_large_itemsets(spark):
    itemset = list(range(30))
    subsets = {
        missing: sorted(set(itemset) - set(missing))
        for n in (1, 2)
        for missing in combinations(itemset, n)
    }
    rows = [
        (itemset, 10),
        ([7], 100),
        *((items, 10 if missing == (7,) else 90) for missing, items in subsets.items()),
    ]
    itemsets_df = spark.createDataFrame(
        rows, "items array<int>, freq bigint"
    ).withColumn("baskets", lit(100))
    rules_df = rules.association_rules(itemsets_df, 0.5).select(
        "antecedents", "consequents", "confidence"
    )
    assert collect_rows(
        rules_df.filter("size(antecedents) + size(consequents) = 30")
    ) == [
        (subsets[7,], [7], 1.0)
    ]


def test_sequence_support_counts_high_volume_customer_once(spark):
    hot_key_df = spark.range(12 * 1500).selectExpr(
        "-1 AS customer", "id div 12 AS visit", "id % 12 AS category"
    )
    typical_df = spark.range(12).selectExpr(
        "id div 4 AS customer", "id % 4 AS visit", "id % 4 AS category"
    )
    sequences_df = mine_frequent_sequences(
        hot_key_df.unionByName(typical_df), "customer", "visit", "category", 0.25, 4
    )
    assert collect_rows(sequences_df.groupBy("freq").count()) == [
        (1, 12 + 12**2 + 12**3 + 12**4 - 15),
        (4, 15),
    ]


@settings(max_examples=5)
@given(
    baskets=st.lists(
        st.tuples(st.sampled_from([None, 1, 2]), st.sets(st.integers(0, 6))),
        min_size=15,
        max_size=40,
    ),
    min_support=st.sampled_from([Fraction(1, 10), Fraction(1, 3)]),
)
@pytest.mark.parametrize("widest_enumeration", [0, 3, 14])
def test_grouped_itemsets_match_brute_force(
    spark, monkeypatch, widest_enumeration, baskets, min_support
):
    monkeypatch.setattr(itemsets, "WIDEST_ENUMERATION", widest_enumeration)
    group_sizes = Counter(group for group, _ in baskets)
    counts = Counter(
        (group, subset)
        for group, items in baskets
        for size in range(1, 8)
        for subset in combinations(sorted(items), size)
    )
    expected = [
        (group, list(subset), count, count / group_sizes[group], group_sizes[group])
        for (group, subset), count in counts.items()
        if count >= min_support * group_sizes[group]
    ]
    df = spark.createDataFrame(
        [(group, sorted(items)) for group, items in baskets],
        "grp int, items array<int>",
    )
    assert_same_rows(
        itemsets.frequent_itemsets(df, min_support, ["grp"]).collect(), expected
    )


def test_itemsets_match_mllib_when_one_basket_contains_all_items(spark):
    rng = random.Random(1)
    orders = [
        sorted({int(rng.paretovariate(0.6)) % 90 for _ in range(6)})
        for _ in range(2048)
    ] + [list(range(5000))]
    df = spark.createDataFrame([(items,) for items in orders], "items array<int>")
    expected_df = (
        FPGrowth(minSupport=0.002)
        .fit(df)
        .freqItemsets.select(sort_array("items"), "freq")
    )
    assert collect_rows(
        itemsets.frequent_itemsets(df, 0.002).select("items", "freq")
    ) == collect_rows(expected_df)


@settings(max_examples=4)
@given(st.lists(EVENTS, min_size=25, max_size=60))
def test_sequences_match_brute_force(spark, events):
    keys = {key for key, _, _ in events}
    expected = []
    for sequence in (
        items for length in range(1, 5) for items in product("abc", repeat=length)
    ):
        visit_combos = list(combinations(range(6), len(sequence)))
        support_count = sum(
            any(
                all((key, *step) in events for step in zip(visits, sequence))
                for visits in visit_combos
            )
            for key in keys
        )
        if support_count >= Fraction(2, 5) * len(keys):
            expected.append((list(sequence), support_count, support_count / len(keys)))
    df = spark.createDataFrame(events, "customer int, visit int, category string")
    assert_same_rows(
        mine_frequent_sequences(df, "customer", "visit", "category", 0.4, 4).collect(),
        expected,
    )
