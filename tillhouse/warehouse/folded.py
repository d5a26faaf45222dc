"""Pre-aggregated ("folded") sales that avoid join fan-out, for jobs that only need sums or distinct counts.

If a high-volume customer appears a thousand times in the source, the fact repeats each of their lines a
thousand times. This module deduplicates and counts customers, stores and products before joining them. Each
resulting row represents ``copies`` fact rows, and its ``quantity`` and ``sales_amount`` are the totals of
those rows, so sums and distinct counts match those of the full fact.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, count, lit

from tillhouse.functions.money import sales_amount
from tillhouse.operators.joins import (
    join_balanced,
    join_skewed,
    estimate_lookup_partitions,
)
from tillhouse.sources.retail import RetailTables
from tillhouse.warehouse import star


def fact_rows(sales_df: DataFrame) -> Column:
    """Return the number of fact rows each row represents: ``copies`` for pre-aggregated sales, otherwise 1."""
    return col("copies") if "copies" in sales_df.columns else lit(1)


def sales(
    orders: DataFrame,
    order_items: DataFrame,
    dims: star.Dimensions,
    partitions: int | None = None,
) -> DataFrame:
    """Build pre-aggregated sales with the fact's columns. For ``partitions``, see ``star.join_order_lines``."""
    valid_orders = get_valid_orders(
        orders, dims.customer_dim.select("customer_id"), dims.store_dim, partitions
    )
    products = dims.product_dim.select("product_id", "category_name")
    return _join_order_lines(valid_orders, order_items, products, partitions).select(
        *star.FACT_COLUMNS, "copies"
    )


def sales_detail(tables: RetailTables, partitions: int | None = None) -> DataFrame:
    """Build pre-aggregated sales enriched with additional source attributes.

    Adds the brand, ``catalog_price``, ``customer_state`` and the times the line and order were recorded.
    Joining the fact back to its dimensions instead would fan out again on duplicate keys.
    """
    customers = tables.customers.select(
        "customer_id", col("state").alias("customer_state")
    )
    catalog = star.build_product_catalog(
        tables.products, tables.brands, tables.categories
    )
    products = catalog.drop("product_name", "model_year").withColumnRenamed(
        "list_price", "catalog_price"
    )
    valid_orders = get_valid_orders(tables.orders, customers, tables.stores, partitions)
    return _join_order_lines(valid_orders, tables.order_items, products, partitions)


def get_valid_orders(
    orders: DataFrame,
    customers: DataFrame,
    stores: DataFrame,
    partitions: int | None = None,
) -> DataFrame:
    """Return orders with a date and a matching store and customer, adding all ``customers`` columns and ``copies``."""
    dated_orders = orders.filter(col("order_date").isNotNull())
    orders_with_stores = _join_deduplicated(
        dated_orders, stores.select("store_id"), "store_id", "store_copies", partitions
    )
    joined_df = _join_deduplicated(
        orders_with_stores, customers, "customer_id", "copies", partitions
    )
    return joined_df.withColumn("copies", col("copies") * col("store_copies")).drop(
        "store_copies"
    )


def _join_deduplicated(
    orders: DataFrame,
    dim_df: DataFrame,
    key: str,
    count_column: str,
    partitions: int | None,
) -> DataFrame:
    """Join orders to a deduplicated dimension, adding its duplicate count as ``count_column``.

    With ``partitions``, the orders of a skewed store or customer are spread across tasks regardless of the
    session's skew thresholds.
    """
    lookup_df = _deduplicate_with_count(dim_df, count_column)
    if not partitions:
        return join_skewed(orders, lookup_df, [key])
    lookup_partitions = estimate_lookup_partitions(dim_df)
    if not lookup_partitions:
        return orders.join(broadcast(lookup_df), key)
    return join_balanced(orders, lookup_df, key, partitions + lookup_partitions)


def _join_order_lines(
    valid_orders: DataFrame,
    order_items: DataFrame,
    products: DataFrame,
    partitions: int | None,
) -> DataFrame:
    joined_df = star.join_order_lines_with_products(
        valid_orders,
        order_items,
        _deduplicate_with_count(products, "product_copies"),
        partitions,
    )
    copies = col("copies") * col("product_copies")
    weighted_df = joined_df.withColumns(
        {"copies": copies, "quantity": col("quantity") * copies}
    )
    return weighted_df.withColumn("sales_amount", sales_amount()).drop("product_copies")


def _deduplicate_with_count(df: DataFrame, count_column: str) -> DataFrame:
    return df.groupBy(*df.columns).agg(count("*").alias(count_column))
