"""Incremental load jobs.

``cutoffs`` split the source into loads by each row's recorded timestamp. Loads already applied to
``output_dir`` are skipped, so an interrupted job is safe to rerun.
"""

from collections.abc import Iterator, Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans.workspace import Workspace
from tillhouse.warehouse import customer_edits
from tillhouse.warehouse.incremental import (
    CustomerDailyRevenueTable,
    IncrementalSalesFact,
    is_recorded_between,
    get_sales_completed_between,
)


def _iter_load_windows(
    cutoffs: Sequence[date],
) -> Iterator[tuple[int, tuple[date | None, date | None]]]:
    """Iterate over ``(load_no, (start, end))`` windows, numbered from 1. ``None`` means unbounded."""
    return enumerate(pairwise([None, *sorted(cutoffs), None]), 1)


def sales_fact_incremental(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoffs: Sequence[date] = (date(2024, 10, 1), date(2025, 1, 1)),
) -> DataFrame:
    """Incrementally load newly recorded orders and order items into the sales fact table."""
    workspace = Workspace(spark, data_dir, output_dir)
    source = workspace.tables
    sales_fact = IncrementalSalesFact(
        spark, workspace.output_path("incremental_sales_fact")
    )
    for load_no, load_window in _iter_load_windows(cutoffs):
        in_window = is_recorded_between(*load_window)
        sales_fact.apply(
            load_no,
            source.orders.filter(in_window),
            source.order_items.filter(in_window),
            workspace.dims,
        )
    return sales_fact.read()


def customer_days_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoffs: Sequence[date] = (date(2024, 10, 1),),
) -> DataFrame:
    """Upsert daily customer revenue. A sale is loaded once both its order and its order item have arrived."""
    workspace = Workspace(spark, data_dir, output_dir)
    target = CustomerDailyRevenueTable(spark, workspace.output_path("customer_days"))
    source = workspace.tables
    for load_no, window in _iter_load_windows(cutoffs):
        target.merge(
            load_no,
            get_sales_completed_between(
                source.orders, source.order_items, workspace.dims, *window
            ),
        )
    return target.read()


def customer_dim_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoffs: Sequence[date] = (date(2024, 1, 1),),
) -> DataFrame:
    """Upsert customer edits into the customer dimension, handling deletes and late-arriving records."""
    workspace = Workspace(spark, data_dir, output_dir)
    customer_dim = customer_edits.CustomerDimension(
        spark, workspace.output_path("current_customers")
    )
    customer_dim.initialize(workspace.extract("sales_customers"))
    for load_no, load_window in _iter_load_windows(cutoffs):
        customer_dim.apply(
            load_no,
            workspace.extract("sales_customer_edits").filter(
                is_recorded_between(*load_window)
            ),
        )
    return customer_dim.read()


def customer_dim_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the SCD Type 2 customer history, which holds every account version and its validity period."""
    workspace = Workspace(spark, data_dir, output_dir)
    customers = workspace.extract("sales_customers")
    edits = workspace.extract("sales_customer_edits")
    return workspace.output.store(
        "customer_dim_history", customer_edits.build_customer_history(customers, edits)
    )


def sales_by_state_at_order_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by the customer's state of residence as of the order date."""
    workspace = Workspace(spark, data_dir)
    edits = workspace.extract("sales_customer_edits")
    return customer_edits.aggregate_sales_by_state_at_order_time(
        workspace.sales_detail, edits
    )
