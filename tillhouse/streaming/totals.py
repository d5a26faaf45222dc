"""Streaming aggregations over order lines: windowed category sales, RFM measures and category pairs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_union,
    coalesce,
    col,
    count,
    explode,
    lit,
    sort_array,
    stack,
    to_date,
    window,
)
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillhouse.functions.money import sales_amount, total_amount, total_units
from tillhouse.operators.checkpoints import checkpoint
from tillhouse.operators.itemsets import collect_baskets
from tillhouse.operators.joins import join_group_summary
from tillhouse.operators.rules import with_rule_ratios
from tillhouse.session import session_settings
from tillhouse.sources.batches import AppendTable, KeyedTable
from tillhouse.streaming.base import SalesStreamJob, StreamJob, foreach_batch_writer
from tillhouse.warehouse import rfm, star


class CategoryWindowsStream(StreamJob):
    """Aggregates sales per category in sliding windows of ``days`` days on ``recorded_at``, starting each midnight.

    Windows never expire. State is one row per day and category, and each micro-batch upserts the rows it changed.
    """

    SCHEMA = "window_start date, category_name string, line_rows bigint, units bigint, revenue decimal(38,6)"
    STATE_PARTITIONS = 8

    def __init__(
        self,
        order_items: DataFrame,
        products: DataFrame,
        categories: DataFrame,
        path: str,
        days: int = 7,
    ):
        super().__init__(order_items.sparkSession, path)
        self._names = checkpoint(
            products.join(categories, "category_id").select(
                "product_id", "category_name"
            )
        )
        self._windows = (
            order_items.join(self._names.lookup(), "product_id")
            .withColumn("sales_amount", sales_amount())
            .groupBy(window("recorded_at", f"{days} days", "1 day"), "category_name")
            .agg(
                count("*").alias("line_rows"),
                total_units().alias("units"),
                total_amount().alias("revenue"),
            )
            .withColumn("window_start", to_date("window.start"))
        )
        self._totals = KeyedTable(
            self.spark,
            self._folder("totals"),
            self.SCHEMA,
            ["window_start", "category_name"],
        )

    def start(self, **trigger: str | bool) -> StreamingQuery:
        # A query keeps one state store per shuffle partition for its lifetime. When the category lookup is
        # broadcast, only aggregates are shuffled, so a few partitions are enough.
        shuffle_conf = {"spark.sql.shuffle.partitions": str(self.STATE_PARTITIONS)}
        with session_settings(self.spark, shuffle_conf if self._names.is_small else {}):
            return super().start(**trigger)

    def _writer(self) -> DataStreamWriter:
        return foreach_batch_writer(self._windows, self._store).outputMode("update")

    def _store(self, updated_windows: DataFrame, batch_id: int) -> None:
        # Materialize the batch even on replay; otherwise the state store would not advance.
        self._totals.upsert(batch_id, checkpoint(updated_windows).rows)

    def read(self) -> DataFrame:
        return self._totals.read()


class RfmMeasuresStream(SalesStreamJob):
    """Maintains recency, frequency and monetary value for each purchasing customer.

    Each customer's purchase dates are stored so that a date whose lines span batches is counted once.
    Recency is computed at read time, since a stored value would change for every customer each new month.
    """

    DAY = ["order_date", "customer_id"]
    TOTALS = "customer_id bigint, last_order_date date, purchase_days bigint, revenue decimal(38,6)"

    def __init__(
        self,
        order_items: DataFrame,
        orders: DataFrame,
        dims: star.Dimensions,
        path: str,
    ):
        super().__init__(order_items, orders, dims, path)
        self._days = AppendTable(
            self.spark, self._folder("days"), "customer_id bigint, order_date date"
        )
        self._totals = KeyedTable(
            self.spark, self._folder("totals"), self.TOTALS, ["customer_id"]
        )

    def apply(self, sales: DataFrame, batch_id: int) -> None:
        if not self._totals.is_pending(batch_id):
            return
        daily_revenue = checkpoint(rfm.aggregate_daily_revenue(sales))
        existing_days = self._days.candidates(
            daily_revenue.rows, self.DAY, before=batch_id
        )
        new_days = self._days.append(
            batch_id, daily_revenue.rows.join(existing_days, self.DAY, "left_anti")
        )
        deltas = (
            daily_revenue.rows.unionByName(
                new_days.withColumn("is_new", lit(True)), allowMissingColumns=True
            )
            .groupBy("customer_id")
            .agg(
                F.max("order_date").alias("last_order_date"),
                count("is_new").alias("purchase_days"),
                F.sum("revenue_per_order").alias("revenue"),
            )
        )
        self._totals.merge(batch_id, deltas, **rfm.get_totals_merge_exprs())

    def read(self) -> DataFrame:
        return rfm.rfm_measures(self._totals.read(), self._dims.customer_dim)


class CategoryPairsStream(SalesStreamJob):
    """Maintains support, confidence and lift for every category pair as items are added to baskets.

    When a basket changes, its old itemset is retracted from the counts and its new itemset is added.
    These deltas are summed per itemset before pairs are generated, so the number of pairs processed
    scales with the number of categories rather than orders.
    """

    # Both names set: pair count. Only first set: single-category count. Both null: total basket count.
    COUNTS = "first string, second string, freq bigint"

    def __init__(
        self,
        order_items: DataFrame,
        orders: DataFrame,
        dims: star.Dimensions,
        path: str,
    ):
        super().__init__(order_items, orders, dims, path)
        self._baskets = KeyedTable(
            self.spark,
            self._folder("baskets"),
            "order_id bigint, items array<string>",
            ["order_id"],
        )
        self._counts = KeyedTable(
            self.spark, self._folder("counts"), self.COUNTS, ["first", "second"]
        )

    def apply(self, sales: DataFrame, batch_id: int) -> None:
        if not self._counts.is_pending(batch_id):
            return
        batch_baskets = checkpoint(collect_baskets(sales))
        old_baskets = self._baskets.matching(
            batch_baskets, before=batch_id
        ).withColumnRenamed("items", "old_items")
        changed_baskets = checkpoint(
            batch_baskets.rows.join(old_baskets, "order_id", "left")
            .withColumn(
                "items",
                coalesce(sort_array(array_union("items", "old_items")), "items"),
            )
            .filter(~col("items").eqNullSafe(col("old_items")))
        ).rows
        self._baskets.upsert(batch_id, changed_baskets)
        self._counts.merge(
            batch_id, _compute_count_deltas(changed_baskets), freq=F.sum("freq")
        )

    def read(self) -> DataFrame:
        counts = self._counts.read()
        category_counts = counts.filter(col("second").isNull()).select("first", "freq")
        directed_pairs = stack(lit(2), "first", "second", "second", "first").alias(
            "antecedent", "consequent"
        )
        pairs = counts.dropna(subset="second").select(directed_pairs, "freq")
        for side in ("antecedent", "consequent"):
            pairs = pairs.join(category_counts.toDF(side, f"{side}_freq"), side)
        basket_count_df = counts.filter(col("first").isNull()).agg(
            F.sum("freq").alias("baskets")
        )
        rules = with_rule_ratios(join_group_summary(pairs, basket_count_df))
        return rules.select(
            "antecedent", "consequent", "freq", "support", "confidence", "lift"
        )


def _compute_count_deltas(baskets: DataFrame) -> DataFrame:
    deltas = baskets.select(
        stack(lit(2), "items", lit(1), "old_items", lit(-1)).alias("items", "change")
    )
    itemset_deltas = (
        deltas.dropna().groupBy("items").agg(F.sum("change").alias("change"))
    )
    item_or_null = explode(array_append("items", lit(None).cast("string")))
    return (
        itemset_deltas.withColumn("first", item_or_null)
        .withColumn("second", item_or_null)
        .filter(col("second").isNull() | (col("first") < col("second")))
        .groupBy("first", "second")
        .agg(F.sum("change").alias("freq"))
    )
