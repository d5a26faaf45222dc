"""Incremental loads for the sales fact and the customer-day table.

Loads are numbered in the order they are applied. They are idempotent: reapplying a load, even after an
interruption, produces the same tables as applying it once.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tillhouse.functions.dates import midnight
from tillhouse.operators.joins import prefilter_by_keys
from tillhouse.sources import files
from tillhouse.sources.batches import AppendTable, KeyedTable
from tillhouse.sources.retail import SCHEMAS
from tillhouse.warehouse import folded, rfm, star


def is_recorded_between(start: date | None, end: date | None) -> Column:
    """Check whether ``recorded_at`` is in the load window ``[start, end)``. None means unbounded."""
    after_start = lit(True) if start is None else col("recorded_at") >= midnight(start)
    return (
        after_start
        if end is None
        else after_start & (col("recorded_at") < midnight(end))
    )


def get_sales_completed_between(
    orders: DataFrame,
    order_items: DataFrame,
    dims: star.Dimensions,
    start: date | None,
    end: date | None,
) -> DataFrame:
    """Return pre-aggregated sales where the later of the line and its order was recorded in the load window.

    New lines are joined to all known orders, and earlier lines to new orders. Each side is filtered at
    the scan, and earlier rows are prefiltered to the load's order ids before the join.
    """
    new_orders, new_lines = (
        df.filter(is_recorded_between(start, end)) for df in (orders, order_items)
    )
    if start is None:
        return folded.sales(new_orders, new_lines, dims)
    known_orders = prefilter_by_keys(
        orders.filter(is_recorded_between(None, end)), new_lines, ["order_id"]
    )
    existing_lines = prefilter_by_keys(
        order_items.filter(is_recorded_between(None, start)), new_orders, ["order_id"]
    )
    return folded.sales(known_orders, new_lines, dims).unionByName(
        folded.sales(new_orders, existing_lines, dims)
    )


class IncrementalSalesFact:
    """The incrementally loaded sales fact, stored at ``path``. Each row has the ``load_no`` that completed it.

    Orders and lines are persisted on arrival, because a line may arrive before its order, and a duplicate
    order in a later load fans out lines that were already matched.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._orders = AppendTable(
            spark, files.child(path, "orders"), SCHEMAS["sales_orders"]
        )
        self._lines = AppendTable(
            spark, files.child(path, "lines"), SCHEMAS["sales_order_items"]
        )
        self._fact = AppendTable(
            spark, files.child(path, "sales_fact"), f"{star.FACT_SCHEMA}, load_no int"
        )

    def applied_loads(self) -> list[int]:
        return list(self._fact.batches())

    def apply(
        self,
        load_no: int,
        orders: DataFrame,
        order_items: DataFrame,
        dims: star.Dimensions,
    ) -> None:
        """Append the sales completed by the newly recorded ``orders`` and ``order_items``."""
        if not self._fact.is_pending(load_no):
            return
        new_orders = self._orders.append(load_no, orders)
        new_lines = self._lines.append(load_no, order_items)
        existing_orders = self._orders.candidates(
            new_lines, ["order_id"], before=load_no
        )
        existing_lines = self._lines.candidates(
            new_orders, ["order_id"], before=load_no
        )
        new_line_sales = star.sales_fact(
            existing_orders.unionByName(new_orders), new_lines, dims
        )
        sales = new_line_sales.unionByName(
            star.sales_fact(new_orders, existing_lines, dims)
        )
        self._fact.append(load_no, sales.withColumn("load_no", lit(load_no)))

    def read(self) -> DataFrame:
        return self._fact.read()


class CustomerDailyRevenueTable:
    """Revenue per customer and date, stored at ``path`` and updated by merging batches of new sales."""

    SCHEMA = "customer_id bigint, order_date date, revenue_per_order decimal(38,6), first_batch int, last_batch int"

    def __init__(self, spark: SparkSession, path: str):
        # New sales have recent dates, so making the date the leading key lets a merge skip older files.
        self._table = KeyedTable(
            spark, path, self.SCHEMA, keys=["order_date", "customer_id"]
        )

    def merge(self, batch_id: int, sales: DataFrame) -> None:
        """Upsert ``sales`` by customer and date, adding to existing totals and inserting missing rows."""
        daily_revenue = rfm.aggregate_daily_revenue(sales).withColumns(
            {"first_batch": lit(batch_id), "last_batch": lit(batch_id)}
        )
        self._table.merge(
            batch_id,
            daily_revenue,
            revenue_per_order=F.sum("revenue_per_order"),
            first_batch=F.min("first_batch"),
            last_batch=F.max("last_batch"),
        )

    def read(self) -> DataFrame:
        """Return the table with a ``merge_result`` column showing how the latest batch affected each row."""
        latest_batch_id = max(self._table.batches(), default=0)
        merge_result = (
            when(col("first_batch") == latest_batch_id, "inserted")
            .when(col("last_batch") == latest_batch_id, "updated")
            .otherwise("kept")
        )
        return self._table.read().select(
            "customer_id",
            "order_date",
            "revenue_per_order",
            merge_result.alias("merge_result"),
        )
