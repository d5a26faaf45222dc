"""Streaming jobs that process all available files and return the result.

When rerun with the same ``output_dir``, each job processes only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans.workspace import Workspace
from tillhouse.streaming.orders import (
    OrderLineMatchStream,
    OrderStagingStream,
    SalesFactStream,
)
from tillhouse.streaming.totals import (
    CategoryPairsStream,
    CategoryWindowsStream,
    RfmMeasuresStream,
)


def stream_stage_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage and deduplicate order headers, flagging those that arrived too late for their quarter's refresh."""
    workspace = Workspace(spark, data_dir, output_dir)
    return OrderStagingStream(
        workspace.stream("sales_orders"), workspace.output_path("order_staging")
    ).catch_up()


def stream_order_line_match(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join the order line and header streams, flagging lines with no matching header within 24 hours."""
    workspace = Workspace(spark, data_dir, output_dir)
    lines = workspace.stream("sales_order_items")
    orders = workspace.stream("sales_orders")
    return OrderLineMatchStream(
        lines, orders, workspace.output_path("order_line_match")
    ).catch_up()


def stream_category_sales_windows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate sales per category over sliding seven-day windows."""
    workspace = Workspace(spark, data_dir, output_dir)
    products = workspace.extract("production_products")
    categories = workspace.extract("production_categories")
    lines = workspace.stream("sales_order_items")
    path = workspace.output_path("category_windows")
    return CategoryWindowsStream(lines, products, categories, path).catch_up()


def stream_sales_fact(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally load the sales fact table from incoming order lines."""
    workspace = Workspace(spark, data_dir, output_dir)
    lines = workspace.stream("sales_order_items")
    path = workspace.output_path("streamed_sales_fact")
    return SalesFactStream(
        lines, workspace.tables.orders, workspace.dims, path
    ).catch_up()


def stream_rfm_measures(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update each buyer's recency, frequency and monetary value."""
    workspace = Workspace(spark, data_dir, output_dir)
    lines = workspace.stream("sales_order_items")
    path = workspace.output_path("rfm_measures")
    return RfmMeasuresStream(
        lines, workspace.tables.orders, workspace.dims, path
    ).catch_up()


def stream_category_pairs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the support, confidence and lift of all category pairs."""
    workspace = Workspace(spark, data_dir, output_dir)
    lines = workspace.stream("sales_order_items")
    path = workspace.output_path("category_pairs")
    return CategoryPairsStream(
        lines, workspace.tables.orders, workspace.dims, path
    ).catch_up()
