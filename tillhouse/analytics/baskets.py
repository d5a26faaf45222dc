"""Market basket analysis for low-cardinality items, such as categories: rule mining and derived reports."""

import math
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    inline,
    lit,
    posexplode,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tillhouse.functions.money import total_amount
from tillhouse.functions.ratios import Threshold, as_share
from tillhouse.operators.checkpoints import checkpoint
from tillhouse.operators.itemsets import (
    select_basket_lines,
    build_basket_patterns,
    collect_baskets,
    frequent_itemsets,
    join_contained_itemsets,
    mine_patterns,
    checkpoint_patterns,
)
from tillhouse.operators.joins import join_group_summary
from tillhouse.operators.rules import (
    RuleGraph,
    association_rules,
    build_rule_graph,
    strong_rules,
    with_rule_ratios,
)
from tillhouse.sources.tables import TableFolder


class BasketAnalysis(NamedTuple):
    """The results of ``analyze_baskets``. Any DataFrame may be empty, but always retains its schema."""

    baskets: DataFrame
    itemsets: DataFrame
    rules: DataFrame
    graph: RuleGraph

    def store(self, folder: TableFolder, **extra_tables: DataFrame) -> DataFrame:
        """Write the results and return the stored rules. The graph is built from them to avoid recomputation."""
        rules = folder.store("association_rules", self.rules)
        vertices, edges = build_rule_graph(rules)
        result_tables = {
            "frequent_itemsets": self.itemsets,
            "rule_vertices": vertices,
            "rule_edges": edges,
        }
        folder.replace_all(result_tables | extra_tables)
        return rules


def analyze_baskets(
    lines: DataFrame,
    min_support: Threshold = 0.2,
    min_confidence: Threshold = 0.2,
    key_col: str = "order_id",
    item_col: str = "category_name",
) -> BasketAnalysis:
    """Build baskets, frequent itemsets, association rules and the graph of strong rules from order lines."""
    baskets = collect_baskets(
        select_basket_lines(lines, key_col, item_col), key_col, item_col
    )
    return mine_baskets(baskets, min_support, min_confidence)


def mine_baskets(
    baskets: DataFrame, min_support: Threshold = 0.2, min_confidence: Threshold = 0.2
) -> BasketAnalysis:
    """Run the same analysis as ``analyze_baskets`` on lines already grouped into baskets."""
    as_share(min_confidence, "min_confidence")
    itemsets = frequent_itemsets(baskets, min_support)
    rules = association_rules(itemsets, min_confidence)
    return BasketAnalysis(baskets, itemsets, rules, build_rule_graph(rules))


def rules_by_group(
    baskets: DataFrame,
    group: str,
    min_support: Threshold = 0.2,
    min_confidence: Threshold = 0.2,
    min_baskets: int = 50,
) -> DataFrame:
    """Mine association rules per ``group`` value, skipping groups with too few baskets to be meaningful."""
    itemsets = frequent_itemsets(baskets, min_support, [group], min_baskets=min_baskets)
    return association_rules(itemsets, min_confidence, [group])


def rule_trend(baskets: DataFrame, period_col: str, rules: DataFrame) -> DataFrame:
    """Compute each rule's counts and ratios per period, including periods where the rule does not hold."""
    group_cols = [period_col]
    patterns = build_basket_patterns(baskets, group_cols).rows
    period_totals = patterns.groupBy(*group_cols).agg(F.sum("weight").alias("baskets"))

    rule_items = sort_array(concat("antecedents", "consequents"))
    tracked_rules = checkpoint(
        rules.select("antecedents", "consequents", rule_items.alias("both"))
    ).rows
    freq_cols = {
        "both": "freq",
        "antecedents": "antecedent_freq",
        "consequents": "consequent_freq",
    }
    itemsets = tracked_rules.select(
        explode(array(*freq_cols)).alias("itemset")
    ).distinct()
    counts = (
        join_contained_itemsets(patterns, itemsets, "itemset")
        .groupBy(*group_cols, "itemset")
        .agg(F.sum("weight"))
    )

    # Safe to collect into one array: the number of periods is bounded by the date range.
    period_summary = period_totals.agg(
        collect_list(struct(*period_totals.columns)).alias("periods")
    )
    trend = join_group_summary(tracked_rules, period_summary).select(
        *freq_cols, inline("periods")
    )
    for itemset_col, freq_col in freq_cols.items():
        trend = trend.join(
            counts.toDF(*group_cols, itemset_col, freq_col),
            [*group_cols, itemset_col],
            "left",
        )
    return with_rule_ratios(
        trend.fillna(0, subset=list(freq_cols.values())).drop("both")
    )


def itemset_revenue(sales: DataFrame, min_support: Threshold = 0.2) -> DataFrame:
    """Compute the revenue of each frequent set of two or more categories, and of the orders containing it.

    Revenue is pre-aggregated by category pattern, so itemsets are joined to patterns rather than orders.
    """
    category_totals = sales.groupBy("order_id", "category_name").agg(
        F.sum("sales_amount").alias("amount")
    )
    orders = category_totals.groupBy("order_id").agg(
        sort_array(collect_list("category_name")).alias("items"),
        collect_list(struct("category_name", "amount")).alias("parts"),
    )
    # Count only the first exploded row of each order, so that weights sum to the order count.
    order_categories = orders.select(
        "items", posexplode("parts").alias("index", "part")
    )
    pattern_totals = checkpoint_patterns(
        order_categories.groupBy("items", "part.category_name").agg(
            F.sum("part.amount").alias("amount"),
            count_if(col("index") == 0).alias("weight"),
        )
    )
    itemsets = mine_patterns(pattern_totals, min_support)
    bundles = itemsets.filter(size("items") >= 2).select(
        col("items").alias("bundle"), col("freq").alias("orders")
    )
    in_bundle = array_contains("bundle", col("category_name"))
    return (
        join_contained_itemsets(pattern_totals.rows, bundles, "bundle")
        .groupBy(col("bundle").alias("items"), "orders")
        .agg(
            total_amount(when(in_bundle, col("amount"))).alias("itemset_revenue"),
            total_amount("amount").alias("basket_revenue"),
        )
    )


def cross_sell_suggestions(
    baskets: DataFrame, min_support: Threshold = 0.2, min_confidence: Threshold = 0.2
) -> DataFrame:
    """Use strong rules to suggest items missing from each basket, with the rule count, best confidence and lift.

    Rules are applied once per distinct item pattern, and the results are joined back to the baskets.
    """
    checkpointed_baskets = checkpoint(baskets).rows
    patterns = build_basket_patterns(checkpointed_baskets)
    rules = strong_rules(
        association_rules(mine_patterns(patterns, min_support), min_confidence)
    )
    suggestions = checkpoint(
        join_contained_itemsets(patterns.rows, rules, "antecedents")
        .withColumn("item", explode(array_except("consequents", "items")))
        .groupBy("items", "item")
        .agg(
            count("*").alias("rules"),
            F.max("confidence").alias("best_confidence"),
            F.max("lift").alias("best_lift"),
        )
    )
    return checkpointed_baskets.join(suggestions.lookup(), "items").drop("items")


def sample_baskets(
    sales: DataFrame, sample_size: int, order_count_hint: int, seed: int = 0
) -> DataFrame:
    """Return a uniform sample of ``sample_size`` complete baskets, or all baskets if there are fewer.

    The orders with the lowest id hashes are selected, so sampling is deterministic. Orders are prefiltered
    by a hash threshold, which is pushed down to the scans ahead of all joins. ``order_count_hint`` is the
    approximate number of orders. It affects how many orders are processed, never which are sampled.
    """
    order_hash = shiftrightunsigned(xxhash64("order_id", lit(seed)), 1)
    fraction = 1.5 * sample_size / max(order_count_hint, 1)
    while True:
        candidate_sales = (
            sales
            if fraction >= 1
            else sales.filter(order_hash < math.ceil(fraction * 2**63))
        )
        baskets = checkpoint(collect_baskets(candidate_sales))
        if baskets.count > sample_size:
            return baskets.rows.orderBy(order_hash, "order_id").limit(sample_size)
        if fraction >= 1:
            return baskets.rows
        fraction *= 4
