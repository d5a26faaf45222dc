"""Aggregated extracts for the business dashboard, small enough for any reporting tool to load."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, count, year

from tillhouse.analytics.sales import monthly_kpis
from tillhouse.functions.dates import month_start
from tillhouse.functions.money import total_amount, total_units
from tillhouse.operators.checkpoints import checkpoint
from tillhouse.operators.joins import join_groups
from tillhouse.warehouse.star import Dimensions


def dashboard_extracts(
    sales: DataFrame, dims: Dimensions, rfm_fact: DataFrame
) -> dict[str, DataFrame]:
    """Build the dashboard extracts, keyed by name.

    Each aggregates all sales at a different grain, so its ``revenue`` reconciles with the fact table.
    ``sales`` is scanned several times and should be the stored fact table.
    """

    def totals(amount_col: str = "revenue", units_col: str = "units") -> list[Column]:
        return [
            total_amount(amount_col).alias("revenue"),
            total_units(units_col).alias("units"),
        ]

    def sum_by(*keys: Column | str) -> DataFrame:
        return checkpoint(
            sales.groupBy(*keys).agg(*totals("sales_amount", "quantity"))
        ).rows

    month = month_start("order_date").alias("month")
    store_days = sum_by("store_id", "order_date")
    store_months = store_days.groupBy("store_id", month).agg(*totals())
    product_keys = ["product_id", "category_name"]
    product_months = _allocate_to_labels(
        sum_by(*product_keys, month),
        dims.product_dim,
        product_keys,
        "product_name",
        "brand_name",
    )
    customer_years = sum_by("customer_id", year("order_date").alias("year"))
    customer_count = count("*").alias("customers")

    return {
        "monthly_overview": monthly_kpis(sales),
        "daily_sales": store_days.groupBy("order_date")
        .agg(*totals())
        .join(dims.time_dim, "order_date"),
        "store_months": _allocate_to_labels(
            store_months, dims.store_dim, ["store_id"], "store_name", "city", "state"
        ),
        "category_brand_months": product_months.groupBy(
            "month", "category_name", "brand_name"
        ).agg(*totals()),
        "product_years": product_months.groupBy(
            year("month").alias("year"), "product_id", "product_name"
        ).agg(*totals()),
        "state_years": _allocate_to_labels(
            customer_years, dims.customer_dim, ["customer_id"], "state"
        )
        .groupBy("year", "state")
        .agg(customer_count, *totals()),
        "segment_years": customer_years.join(
            rfm_fact.select("customer_id", "customer_segment"), "customer_id"
        )
        .groupBy("year", "customer_segment")
        .agg(customer_count, *totals()),
    }


def _allocate_to_labels(
    totals: DataFrame, dimension: DataFrame, join_keys: list[str], *label_cols: str
) -> DataFrame:
    """Allocate ``totals`` across each key's ``label_cols`` values, weighted by dimension row count.

    The fact table repeats a sale for each matching dimension row, so an equal split per row is exact.
    """
    label_counts = dimension.groupBy(*join_keys, *label_cols).agg(
        count("*").alias("part")
    )
    shares = join_groups(
        label_counts,
        label_counts.groupBy(*join_keys).agg(F.sum("part").alias("listings")),
        join_keys,
    )
    allocated_cols = {
        "revenue": col("revenue") * col("part") / col("listings"),
        "units": call_function("div", col("units") * col("part"), col("listings")),
    }
    return (
        join_groups(totals, shares, join_keys)
        .withColumns(allocated_cols)
        .drop("part", "listings")
    )
