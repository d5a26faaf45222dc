"""Product affinity jobs based on co-occurrence within orders."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import products
from tillhouse.plans.workspace import Workspace


def _order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return Workspace(spark, data_dir).extract("sales_order_items")


def product_association_rules(
    spark: SparkSession,
    data_dir: str,
    min_support: float = 0.0005,
    min_confidence: float = 0.2,
) -> DataFrame:
    """Mine association rules at the product level, where item cardinality is high and support is low."""
    rules = products.product_rules(
        _order_items(spark, data_dir), min_support, min_confidence
    )
    return rules.select(
        "antecedents", "consequents", "freq", "support", "confidence", "lift"
    )


def products_bought_together(
    spark: SparkSession, data_dir: str, limit: int = 5
) -> DataFrame:
    """List the most frequently co-purchased products for each product."""
    return products.bought_together(_order_items(spark, data_dir), limit)


def approx_frequent_product_pairs(
    spark: SparkSession, data_dir: str, min_support: float = 0.001
) -> DataFrame:
    """Find approximate frequent product pairs without maintaining a count for every pair."""
    pairs = products.common_pairs(_order_items(spark, data_dir), min_support)
    return pairs.withColumnRenamed("freq", "approx_orders")


def rule_graph_rank(
    spark: SparkSession, data_dir: str, min_confidence: float = 0.2
) -> DataFrame:
    """Rank products by centrality in the directed graph of strong association rules."""
    return products.product_rank(
        products.strong_edges(_order_items(spark, data_dir), min_confidence)
    )


def cross_sell_paths(
    spark: SparkSession, data_dir: str, min_confidence: float = 0.2
) -> DataFrame:
    """Find shortest paths and their hop counts between products in the graph of strong association rules."""
    return products.cross_sell_paths(
        products.strong_edges(_order_items(spark, data_dir), min_confidence)
    )


def product_families(
    spark: SparkSession, data_dir: str, min_overlap: float = 0.05
) -> DataFrame:
    """Group products into families using the connected components of the frequent co-purchase graph."""
    return products.product_families(_order_items(spark, data_dir), min_overlap)
