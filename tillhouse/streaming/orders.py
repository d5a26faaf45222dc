"""Streaming ingestion into the warehouse: order staging, line-to-header matching, and the sales fact table."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, lit, to_date
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.functions.dates import is_late_arriving
from tillhouse.operators.joins import join_groups
from tillhouse.sources.batches import AppendTable
from tillhouse.sources.retail import SCHEMAS
from tillhouse.streaming.base import SalesStreamJob, StreamJob, foreach_batch_writer
from tillhouse.warehouse import star


class OrderStagingStream(StreamJob):
    """Stages orders, deduplicating identical rows across all batches and flagging late arrivals."""

    def __init__(self, orders: DataFrame, path: str):
        super().__init__(orders.sparkSession, path)
        self._orders = orders
        schema = f"{SCHEMAS['sales_orders']}, days_late int, missed_refresh boolean"
        self._staged = AppendTable(self.spark, self._folder("sales_orders"), schema)

    def _writer(self) -> DataStreamWriter:
        return foreach_batch_writer(self._orders, self.apply)

    def apply(self, orders: DataFrame, batch_id: int) -> None:
        staged_orders = self._staged.candidates(orders, ["order_id"], before=batch_id)
        new_orders = join_groups(
            orders.distinct(), staged_orders, orders.columns, "left_anti"
        )
        lateness_columns = {
            "days_late": datediff(to_date("recorded_at"), "order_date"),
            "missed_refresh": is_late_arriving("order_date", "recorded_at"),
        }
        self._staged.append(batch_id, new_orders.withColumns(lateness_columns))

    def read(self) -> DataFrame:
        return self._staged.read()


class SalesFactStream(SalesStreamJob):
    """Appends incoming sales to the fact table. Duplicate lines are kept, but replaying a batch is idempotent."""

    def __init__(
        self,
        order_items: DataFrame,
        orders: DataFrame,
        dims: star.Dimensions,
        path: str,
    ):
        super().__init__(order_items, orders, dims, path)
        self._fact = AppendTable(
            self.spark, self._folder("sales_fact"), star.FACT_SCHEMA
        )

    def _sales(self, orders: DataFrame, lines: DataFrame) -> DataFrame:
        return star.sales_fact(orders, lines, self._dims)

    def apply(self, sales: DataFrame, batch_id: int) -> None:
        self._fact.append(batch_id, sales)

    def read(self) -> DataFrame:
        return self._fact.read()


class OrderLineMatchStream(StreamJob):
    """Joins each line to the headers of its order recorded within ``tolerance`` before or after it.

    A line with no such header is reported as unmatched immediately, and becomes matched if one arrives later.
    Spark's stream-stream outer join would buffer unmatched lines until the watermark passed, never emit the
    final ones, and drop rows that arrive behind the watermark.
    """

    LINE = "order_id bigint, line_no int, product_id bigint, line_recorded_at timestamp_ntz"
    HEADER = "header_recorded_at timestamp_ntz, customer_id bigint, store_id bigint, order_date date"

    def __init__(
        self,
        order_items: DataFrame,
        orders: DataFrame,
        path: str,
        tolerance: timedelta = timedelta(hours=24),
    ):
        super().__init__(orders.sparkSession, path)
        lines = order_items.select(
            "order_id",
            "line_no",
            "product_id",
            col("recorded_at").alias("line_recorded_at"),
        )
        headers = orders.withColumnRenamed("recorded_at", "header_recorded_at")
        self._arrivals = lines.unionByName(headers, allowMissingColumns=True)
        self._tolerance = tolerance
        self._lines = AppendTable(self.spark, self._folder("lines"), self.LINE)
        self._headers = AppendTable(
            self.spark, self._folder("headers"), f"order_id bigint, {self.HEADER}"
        )
        outcome_schema = (
            f"{self.LINE}, matched boolean, {self.HEADER}, line_waited boolean"
        )
        self._outcomes = AppendTable(
            self.spark, self._folder("outcomes"), outcome_schema
        )

    def _writer(self) -> DataStreamWriter:
        return foreach_batch_writer(self._arrivals, self.apply)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        new_lines = self._lines.append(
            batch_id, batch_df.dropna(subset="line_recorded_at")
        )
        new_headers = self._headers.append(
            batch_id, batch_df.dropna(subset="header_recorded_at")
        )
        headers = self._headers.candidates(
            new_lines, ["order_id"], before=batch_id
        ).unionByName(new_headers)
        existing_lines = self._lines.candidates(
            new_headers, ["order_id"], before=batch_id
        )
        initial_outcomes = self._pair(new_lines, headers, "left").withColumn(
            "line_waited", lit(False)
        )
        late_matches = self._pair(existing_lines, new_headers, "inner").withColumn(
            "line_waited", lit(True)
        )
        self._outcomes.append(batch_id, initial_outcomes.unionByName(late_matches))

    def _pair(self, lines: DataFrame, headers: DataFrame, how: str) -> DataFrame:
        in_tolerance = F.abs(
            col("line_recorded_at") - col("header_recorded_at")
        ) <= lit(self._tolerance)
        same_order = col("order_id") == col("header_order_id")
        joined = lines.join(
            headers.withColumnRenamed("order_id", "header_order_id"),
            same_order & in_tolerance,
            how,
        )
        return joined.withColumn("matched", col("header_order_id").isNotNull())

    def read(self) -> DataFrame:
        outcomes = self._outcomes.read()
        # Whether a line matches depends only on its order ID and timestamp.
        join_keys = ["order_id", "line_recorded_at"]
        late_matches = outcomes.filter("line_waited").select(*join_keys)
        unmatched_lines = outcomes.filter("NOT matched").join(
            late_matches, join_keys, "left_anti"
        )
        return (
            outcomes.filter("matched").unionByName(unmatched_lines).drop("line_waited")
        )
