"""The star schema: four dimension tables and a fact table with one row per order line.

All joins are inner joins on the source's natural keys, and nothing is deduplicated. A null or unmatched key drops
a line and a duplicate key causes fan-out; ``tillhouse.warehouse.audits`` accounts for both.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from tillhouse.functions.dates import date_parts
from tillhouse.functions.money import sales_amount
from tillhouse.operators.joins import (
    estimate_join_partitions,
    join_balanced,
    estimate_lookup_partitions,
)
from tillhouse.sources.retail import CONTACT_COLUMNS, RetailTables

FACT_SCHEMA = (
    "order_id bigint, order_date date, customer_id bigint, product_id bigint, store_id bigint, "
    "category_name string, quantity int, list_price decimal(12,2), discount decimal(5,2), "
    "sales_amount decimal(33,6)"
)
FACT_COLUMNS = tuple(field.split()[0] for field in FACT_SCHEMA.split(", "))

# Order lines of up to this size in Parquet fit in one task, so the row count can be skipped.
UNCOUNTED_LINE_BYTES = 8 * 2**20


class Dimensions(NamedTuple):
    """The four dimension tables. Field names match the warehouse table names."""

    time_dim: DataFrame
    customer_dim: DataFrame
    product_dim: DataFrame
    store_dim: DataFrame

    def by_name(self) -> Mapping[str, DataFrame]:
        return self._asdict()


def time_dim(orders: DataFrame) -> DataFrame:
    """Return the distinct order dates, including null, with their date parts."""
    return (
        orders.select("order_date")
        .distinct()
        .select("order_date", *date_parts("order_date"))
    )


def customer_dim(customers: DataFrame) -> DataFrame:
    return customers.select("customer_id", *CONTACT_COLUMNS)


def store_dim(stores: DataFrame) -> DataFrame:
    return stores.select("store_id", "store_name", "city", "state")


def build_product_catalog(
    products: DataFrame, brands: DataFrame, categories: DataFrame
) -> DataFrame:
    """Inner join products to brands and categories, keeping all columns of the three tables."""
    return products.join(brands, "brand_id").join(categories, "category_id")


def product_dim(
    products: DataFrame, brands: DataFrame, categories: DataFrame
) -> DataFrame:
    return build_product_catalog(products, brands, categories).select(
        "product_id",
        "product_name",
        "brand_name",
        "category_name",
        "model_year",
        "list_price",
    )


def dimensions(tables: RetailTables) -> Dimensions:
    return Dimensions(
        time_dim(tables.orders),
        customer_dim(tables.customers),
        product_dim(tables.products, tables.brands, tables.categories),
        store_dim(tables.stores),
    )


def line_partitions(
    orders: DataFrame, order_items: DataFrame, order_items_bytes: int
) -> int | None:
    """Estimate ``partitions`` for ``join_order_lines``, given the stored size of ``order_items``."""
    return (
        estimate_join_partitions([orders, order_items], "order_id")
        if order_items_bytes > UNCOUNTED_LINE_BYTES
        else None
    )


def join_order_lines(
    orders: DataFrame, order_items: DataFrame, partitions: int | None = None
) -> DataFrame:
    """Join each order line to its order header.

    This is the only join where both tables grow with sales volume, so neither is broadcast,
    however well it compresses. With ``partitions`` from ``line_partitions``, the task count scales with the
    number of lines and task size stays bounded, regardless of the session's configured partition size.
    """
    headers = orders.withColumnRenamed("recorded_at", "order_recorded_at")
    lines = order_items.withColumnRenamed("recorded_at", "line_recorded_at")
    if partitions:
        headers, lines = (
            df.repartition(partitions, "order_id") for df in (headers, lines)
        )
    return lines.join(headers.hint("merge"), "order_id")


def join_order_lines_with_products(
    orders: DataFrame,
    order_items: DataFrame,
    products: DataFrame,
    partitions: int | None = None,
) -> DataFrame:
    """Join the output of ``join_order_lines`` to ``products``.

    If ``partitions`` is set, the result has that many partitions, keyed by ``order_id``. A final shuffle by product
    would cause skew: one task would have to sort and aggregate every sale of a best seller. To avoid this, a small
    catalog is broadcast regardless of Spark's size estimate, and a large one is joined to the lines before the
    join to orders.
    """
    lines = join_order_lines(orders, order_items, partitions)
    joined = lines.join(products, "product_id")
    if not partitions:
        return joined
    catalog_partitions = estimate_lookup_partitions(products)
    if not catalog_partitions:
        return lines.join(broadcast(products), "product_id")
    enriched_items = join_balanced(
        order_items, products, "product_id", partitions + catalog_partitions
    )
    return join_order_lines(orders, enriched_items, partitions).select(*joined.columns)


def sales_fact(
    orders: DataFrame,
    order_items: DataFrame,
    dims: Dimensions,
    discount_unit: str = "percent",
    partitions: int | None = None,
) -> DataFrame:
    """Build the sales fact table, using the order line price rather than the catalog price.

    Order headers are joined to the dimensions before the lines, so only headers are shuffled by customer. The time
    dimension has one row per order date, so filtering out null dates is equivalent to joining it.
    """
    headers = (
        orders.filter(col("order_date").isNotNull())
        .join(dims.store_dim.select("store_id"), "store_id")
        .join(dims.customer_dim.select("customer_id"), "customer_id")
    )
    return (
        join_order_lines_with_products(
            headers,
            order_items,
            dims.product_dim.select("product_id", "category_name"),
            partitions,
        )
        .withColumn("sales_amount", sales_amount(unit=discount_unit))
        .select(*FACT_COLUMNS)
    )
