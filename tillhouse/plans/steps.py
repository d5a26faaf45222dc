"""Intermediate steps of the larger jobs, each runnable on its own to trace how a metric is derived."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from tillhouse.analytics.baskets import mine_baskets
from tillhouse.functions import dates, money
from tillhouse.functions.itemsets import itemset_label
from tillhouse.operators import itemsets, ranking, rules
from tillhouse.plans.baskets import THRESHOLD_STEPS
from tillhouse.plans.workspace import Workspace
from tillhouse.warehouse import rfm, star


def order_date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year, quarter, month and day of each order."""
    orders = Workspace(spark, data_dir).extract("sales_orders")
    return orders.select("order_id", "order_date", *dates.date_parts("order_date"))


def order_date_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yyyymmdd date key of each order."""
    orders = Workspace(spark, data_dir).extract("sales_orders")
    return orders.select(
        "order_id", "order_date", dates.date_key("order_date").alias("date_key")
    )


def line_amounts(
    spark: SparkSession, data_dir: str, discount_unit: str = "percent"
) -> DataFrame:
    """Return the sales amount of each source order line, including lines excluded from the fact table."""
    lines = Workspace(spark, data_dir).extract("sales_order_items")
    amount = money.sales_amount(unit=discount_unit).alias("sales_amount")
    return lines.select(
        "order_id", "line_no", "quantity", "list_price", "discount", amount
    )


def order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines joined to their headers, before dimension joins drop or duplicate any rows."""
    workspace = Workspace(spark, data_dir)
    orders = workspace.extract("sales_orders")
    lines = workspace.extract("sales_order_items")
    return star.join_order_lines(orders, lines, workspace.line_partitions)


def sales_preview(spark: SparkSession, data_dir: str, limit: int = 5) -> DataFrame:
    """Return the first ``limit`` rows of the sales fact table."""
    return ranking.preview(Workspace(spark, data_dir).fact, star.FACT_COLUMNS, limit)


def sale_date_anchors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct sale date with the anchor date used to calculate recency."""
    return rfm.with_anchor_date(
        Workspace(spark, data_dir).sales.select("order_date").distinct()
    )


def sale_date_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of month boundaries between each sale date and the anchor date."""
    return sale_date_anchors(spark, data_dir).withColumn(
        "recency", dates.month_diff("anchor_date", "order_date")
    )


def known_customer_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer-day rows used for RFM, once per matching customer dimension row."""
    workspace = Workspace(spark, data_dir)
    return rfm.get_known_customer_days(
        rfm.customer_days(workspace.sales), workspace.dims.customer_dim
    )


def rfm_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's recency, frequency and monetary value before scoring."""
    workspace = Workspace(spark, data_dir)
    return rfm.rfm_measures(
        rfm.aggregate_customer_totals(rfm.aggregate_daily_revenue(workspace.sales)),
        workspace.dims.customer_dim,
    )


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's R, F and M quartile scores."""
    return _build_customer_segments(spark, data_dir).select(
        "customer_id", *rfm.SCORE_COLUMNS
    )


def rfm_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's scores as a single RFM code."""
    return _build_customer_segments(spark, data_dir).select("customer_id", "rfm_score")


def rfm_segment_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the segment and customer count for each combination of RFM scores."""
    return (
        _build_customer_segments(spark, data_dir)
        .groupBy(*rfm.SCORE_COLUMNS, "customer_segment")
        .agg(count("*").alias("customers"))
    )


def _build_customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    workspace = Workspace(spark, data_dir)
    return rfm.segment_customers(workspace.sales, workspace.dims.customer_dim)


def basket_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two fact table columns used as input to basket analysis."""
    return itemsets.select_basket_lines(Workspace(spark, data_dir).fact)


def basket_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's categories as a single label."""
    return (
        Workspace(spark, data_dir)
        .baskets()
        .select("order_id", itemset_label("items").alias("label"))
    )


def candidate_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return metrics for the category rules that meet the lowest available support and confidence thresholds."""
    min_threshold = THRESHOLD_STEPS[0]
    return rules.select_rule_metrics(
        mine_baskets(
            Workspace(spark, data_dir).baskets(), min_threshold, min_threshold
        ).rules
    )
