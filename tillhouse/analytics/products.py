"""Product-level co-purchase analysis. These jobs read only the order lines."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tillhouse.functions.ratios import Threshold, as_share, ratio_at_least
from tillhouse.operators import graph
from tillhouse.operators.checkpoints import checkpoint
from tillhouse.operators.cooccurrence import PairCounter
from tillhouse.operators.itemsets import collect_baskets, frequent_itemsets
from tillhouse.operators.rules import association_rules, strong_rules


def _pair_counter(order_items: DataFrame) -> PairCounter:
    return PairCounter(order_items, "order_id", "product_id")


def _mask_rare_products(
    order_items: DataFrame, min_support: Threshold, min_count: int
) -> DataFrame:
    """Null out products on too few order lines to be frequent, keeping the rows so their orders still count.

    The threshold bounds the number of remaining products, and therefore basket size, regardless of catalog size.
    """
    order_count = order_items.select("order_id").distinct().count()
    required_count = max(
        min_count, math.ceil(as_share(min_support, "min_support") * order_count)
    )
    frequent_products = checkpoint(
        order_items.groupBy("product_id").count().filter(col("count") >= required_count)
    )
    lines = order_items.select("order_id", "product_id").join(
        frequent_products.lookup(), "product_id", "left"
    )
    return lines.select(
        "order_id",
        when(col("count").isNotNull(), col("product_id")).alias("product_id"),
    )


def product_rules(
    order_items: DataFrame,
    min_support: Threshold = 0.0005,
    min_confidence: Threshold = 0.2,
    min_count: int = 3,
) -> DataFrame:
    """Mine association rules between product sets of any size."""
    baskets = collect_baskets(
        _mask_rare_products(order_items, min_support, min_count), item="product_id"
    )
    return association_rules(
        frequent_itemsets(baskets, min_support, min_count=min_count), min_confidence
    )


def bought_together(order_items: DataFrame, limit: int = 5) -> DataFrame:
    """Return the top ``limit`` co-purchased products for each product, ranked by shared order count."""
    return (
        _pair_counter(order_items)
        .top_partners(limit)
        .select(
            col("antecedent").alias("product_id"),
            "position",
            col("consequent").alias("other_product_id"),
            col("freq").alias("shared_orders"),
            "confidence",
            "lift",
        )
    )


def common_pairs(order_items: DataFrame, min_support: Threshold = 0.001) -> DataFrame:
    """Return the product pairs that meet ``min_support`` and appear in at least two orders.

    A pair is never more frequent than its rarer product, so rare products are pruned before building baskets.
    The number of counters depends on the threshold rather than the data volume, and the counts are exact.
    """
    lines = _mask_rare_products(order_items, min_support, min_count=2)
    pairs = _pair_counter(lines).frequent_pairs(min_count=2, min_support=min_support)
    return pairs.filter(col("antecedent") < col("consequent")).select(
        col("antecedent").alias("product_a"),
        col("consequent").alias("product_b"),
        "freq",
        "baskets",
    )


def strong_edges(
    order_items: DataFrame, min_confidence: Threshold = 0.2, min_count: int = 3
) -> DataFrame:
    """Return product-to-product rules with a lift above 1 as edges weighted by lift."""
    pairs = _pair_counter(order_items).frequent_pairs(
        min_count, min_confidence=min_confidence
    )
    return (
        strong_rules(pairs)
        .select("antecedent", "consequent", "lift")
        .toDF("src", "dst", "weight")
    )


def product_rank(edges: DataFrame) -> DataFrame:
    """Compute the PageRank of each product in the rule graph."""
    return graph.page_rank(edges).withColumnRenamed("id", "product_id")


def cross_sell_paths(edges: DataFrame) -> DataFrame:
    """Find shortest paths between products in the rule graph, with the hop count and next product to offer."""
    paths = graph.shortest_paths(edges).select("src", "dst", "hops", "first_step")
    return paths.toDF("from_product_id", "to_product_id", "hops", "next_product_id")


def product_families(
    order_items: DataFrame, min_overlap: Threshold = Fraction(1, 20), min_count: int = 3
) -> DataFrame:
    """Group products into connected components, linking those whose orders have Jaccard overlap >= ``min_overlap``."""
    counter = _pair_counter(order_items)
    # Safe to prefilter on confidence: the Jaccard overlap never exceeds it in either direction.
    pairs = counter.frequent_pairs(min_count, min_confidence=min_overlap)
    union_count = col("antecedent_freq") + col("consequent_freq") - col("freq")
    edges = pairs.filter(ratio_at_least("freq", union_count, min_overlap)).select(
        "antecedent", "consequent"
    )
    families = graph.connected_components(
        counter.items().withColumnRenamed("item", "id"), edges.toDF("src", "dst")
    )
    return families.toDF("product_id", "family_id", "family_size")
