"""Generate association rules from frequent itemsets and render them as text or a graph.

Each rule carries the counts used to compute its metrics: ``freq`` (baskets containing both sides),
``antecedent_freq`` and ``consequent_freq`` (baskets containing each side) and ``baskets`` (the total).
Threshold checks and rounding use these exact counts.
"""

from collections.abc import Sequence
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_remove,
    bit_count,
    bitwise_not,
    col,
    count_if,
    explode,
    forall,
    format_string,
    lit,
    size,
    when,
)

from tillhouse.functions.itemsets import itemset_label, subset, subset_masks
from tillhouse.functions.ratios import (
    Threshold,
    as_share,
    exact_product,
    ratio_exceeds,
    ratio,
    ratio_at_least,
    format_ratio,
)
from tillhouse.operators.checkpoints import checkpoint
from tillhouse.operators.joins import join_groups, union_all

RULE_COLUMNS = ("antecedents", "consequents", "support", "confidence", "lift")

# Maximum itemset size for which all antecedent/consequent splits are enumerated in a single pass.
WIDEST_SPLIT = 10


class RuleGraph(NamedTuple):
    """``vertices`` has the column ``id``; ``edges`` has ``src``, ``dst`` and ``weight``."""

    vertices: DataFrame
    edges: DataFrame


def _lift_fraction() -> tuple[Column, Column]:
    return exact_product("freq", "baskets"), exact_product(
        "antecedent_freq", "consequent_freq"
    )


def with_rule_ratios(counts: DataFrame) -> DataFrame:
    """Add ``support``, ``confidence`` and ``lift``, computed from each rule's four count columns."""
    return counts.withColumns(
        {
            "support": ratio("freq", "baskets"),
            "confidence": ratio("freq", "antecedent_freq"),
            "lift": ratio(*_lift_fraction()),
        }
    )


def association_rules(
    itemsets: DataFrame, min_confidence: Threshold = 0.2, by: Sequence[str] = ()
) -> DataFrame:
    """Generate all association rules that meet ``min_confidence`` from the frequent itemsets.

    Either side may contain multiple items, whereas MLlib's rules have a single consequent. Every subset
    of a frequent itemset is frequent, so the counts of both sides can be looked up in ``itemsets``.

    For large itemsets, consequents are expanded one item at a time. Expansion never increases confidence,
    so a branch is pruned as soon as a rule falls below the threshold (Agrawal and Srikant, 1994).
    """
    threshold = as_share(min_confidence, "min_confidence")
    frequent = checkpoint(itemsets, wide=count_if(size("items") > WIDEST_SPLIT))
    masked = frequent.rows.filter(size("items") <= WIDEST_SPLIT).withColumn(
        "mask", explode(subset_masks("items"))
    )
    splits = masked.filter(bit_count("mask") < size("items")).select(
        *by,
        subset("items", "mask").alias("antecedents"),
        subset("items", bitwise_not("mask")).alias("consequents"),
        "freq",
        "baskets",
    )

    def join_itemset_freq(
        rules: DataFrame, itemset_col: str, freq_col: str
    ) -> DataFrame:
        counts = frequent.rows.select(
            *by, col("items").alias(itemset_col), col("freq").alias(freq_col)
        )
        return join_groups(rules, frequent.lookup(counts), [*by, itemset_col])

    def filter_by_confidence(candidates: DataFrame) -> DataFrame:
        with_freq = join_itemset_freq(
            candidates.select(*splits.columns), "antecedents", "antecedent_freq"
        )
        return with_freq.filter(ratio_at_least("freq", "antecedent_freq", threshold))

    rule_dfs = [filter_by_confidence(splits)]
    frontier_count = frequent.metrics["wide"]
    initial_sides = {"antecedents": col("items"), "consequents": F.slice("items", 1, 0)}
    frontier = frequent.rows.filter(size("items") > WIDEST_SPLIT).withColumns(
        initial_sides
    )
    while frontier_count:
        level = checkpoint(filter_by_confidence(_expand_consequents(frontier)))
        frontier, frontier_count = level.rows, level.count
        rule_dfs.append(frontier)
    return with_rule_ratios(
        join_itemset_freq(union_all(rule_dfs), "consequents", "consequent_freq")
    )


def _expand_consequents(rules: DataFrame) -> DataFrame:
    """Generate candidates by moving one antecedent to the consequents, in ascending order to avoid duplicates."""
    item = col("item")
    candidates = rules.filter(size("antecedents") > 1).withColumn(
        "item", explode("antecedents")
    )
    return candidates.filter(
        forall("consequents", lambda consequent: consequent < item)
    ).withColumns(
        {
            "antecedents": array_remove("antecedents", item),
            "consequents": array_append("consequents", item),
        }
    )


def select_rule_metrics(rules: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Select the grouping columns, antecedents, consequents, support, confidence and lift."""
    return rules.select(*by, *RULE_COLUMNS)


def is_strong(min_lift: Threshold = 1) -> Column:
    """Return whether a rule's lift is strictly above ``min_lift``. Independent sides have a lift of exactly 1."""
    return ratio_exceeds(*_lift_fraction(), min_lift)


def strong_rules(rules: DataFrame, min_lift: Threshold = 1) -> DataFrame:
    return rules.filter(is_strong(min_lift))


def with_significance(rules: DataFrame) -> DataFrame:
    """Add three measures of a rule's deviation from statistical independence.

    ``leverage`` is the observed support minus the support expected under independence. ``conviction`` is
    the ratio of expected to observed rule failures, and is null if the rule never fails. ``chi_square``
    tests independence with one degree of freedom, so values above 10.8 are significant at p < 0.001.
    """
    deviation = (
        exact_product("freq", "baskets")
        - exact_product("antecedent_freq", "consequent_freq")
    ).cast("double")
    baskets, antecedent_freq, consequent_freq = (
        col(col_name).cast("double")
        for col_name in ("baskets", "antecedent_freq", "consequent_freq")
    )
    expected_failures = antecedent_freq * (baskets - consequent_freq) / baskets
    marginal_product = (
        antecedent_freq
        * (baskets - antecedent_freq)
        * consequent_freq
        * (baskets - consequent_freq)
    )
    return rules.withColumns(
        {
            "leverage": deviation / baskets**2,
            "conviction": ratio(expected_failures, antecedent_freq - col("freq")),
            "chi_square": ratio(baskets * deviation**2, marginal_product),
        }
    )


def describe_rules(rules: DataFrame) -> DataFrame:
    """Format each rule as a ``description`` like ``A, B → C (Support: 0.40, Confidence: 0.80, Lift: 1.60)``."""
    description = format_string(
        "%s → %s (Support: %s, Confidence: %s, Lift: %s)",
        itemset_label("antecedents"),
        itemset_label("consequents"),
        format_ratio("freq", "baskets"),
        format_ratio("freq", "antecedent_freq"),
        format_ratio(*_lift_fraction()),
    )
    return rules.select("antecedents", "consequents", description.alias("description"))


def build_rule_graph(rules: DataFrame, min_lift: Threshold = 1) -> RuleGraph:
    """Build a directed graph of the strong rules, with itemset labels as vertices and lift as the edge weight.

    Item names can contain commas, so different rules can map to the same edge. The maximum lift is kept.
    """
    endpoints = itemset_label("antecedents").alias("src"), itemset_label(
        "consequents"
    ).alias("dst")
    edges = (
        strong_rules(rules, min_lift)
        .groupBy(*endpoints)
        .agg(F.max("lift").alias("weight"))
    )
    return RuleGraph(
        edges.select(explode(array("src", "dst")).alias("id")).distinct(), edges
    )


def sweep_thresholds(
    itemsets: DataFrame,
    rules: DataFrame,
    supports: Sequence[Decimal],
    confidences: Sequence[Decimal],
) -> DataFrame:
    """Count the ``itemsets``, ``rules`` and ``strong_rules`` for each pair of support and confidence thresholds.

    The inputs must have been mined at the lowest thresholds. Each itemset and rule is then counted for
    every threshold pair it meets, so mining only runs once.
    """

    def get_met_thresholds(total_col: str, thresholds: Sequence[Decimal]) -> Column:
        return array_compact(
            array(
                *(
                    when(ratio_at_least("freq", total_col, t), lit(t))
                    for t in thresholds
                )
            )
        )

    def tag_rows(
        df: DataFrame, kind: Column, support_array: Column, confidence_array: Column
    ) -> DataFrame:
        return df.select(
            kind.alias("kind"),
            support_array.alias("supports"),
            confidence_array.alias("confidences"),
        )

    def sum_counts(*kinds: str) -> Column:
        return F.sum(when(col("kind").isin(*kinds), col("count")).otherwise(0))

    all_supports = array(*map(lit, supports))
    all_confidences = array(*map(lit, confidences))
    met_supports = get_met_thresholds("baskets", supports)
    met_confidences = get_met_thresholds("antecedent_freq", confidences)
    tagged = union_all(
        [
            tag_rows(
                itemsets.sparkSession.range(1),
                lit("setting"),
                all_supports,
                all_confidences,
            ),
            tag_rows(itemsets, lit("itemset"), met_supports, all_confidences),
            tag_rows(
                rules,
                when(is_strong(), "strong").otherwise("weak"),
                met_supports,
                met_confidences,
            ),
        ]
    )
    return (
        tagged.groupBy("kind", "supports", "confidences")
        .count()
        .withColumn("min_support", explode("supports"))
        .withColumn("min_confidence", explode("confidences"))
        .groupBy("min_support", "min_confidence")
        .agg(
            sum_counts("itemset").alias("itemsets"),
            sum_counts("weak", "strong").alias("rules"),
            sum_counts("strong").alias("strong_rules"),
        )
    )
