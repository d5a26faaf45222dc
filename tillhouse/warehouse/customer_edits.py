"""The customer dimension under a log of edits: its current state, its history, and sales as of then.

Edits count in the order they took effect, by ``edited_at`` and then ``edit_id``, never in the order they
arrived. Every edit other than a delete carries the customer's whole new row.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    desc,
    last,
    lit,
    struct,
    to_date,
    when,
    year,
)

from tillhouse.functions.money import total_amount, total_units
from tillhouse.operators.checkpoints import checkpoint
from tillhouse.operators.joins import join_skewed
from tillhouse.operators.ranking import top_per_group, with_next_value
from tillhouse.sources.batches import KeyedTable
from tillhouse.sources.retail import CONTACT_COLUMNS, SCHEMAS


def _is_delete() -> Column:
    return col("edit_kind").eqNullSafe("delete")


def _get_latest_edits(edits: DataFrame, keys: list[str]) -> DataFrame:
    return top_per_group(edits, keys, [desc("edited_at"), desc("edit_id")], 1).drop(
        "position"
    )


def get_deleted_customers(edits: DataFrame) -> DataFrame:
    """Return the ``customer_id`` of each customer whose latest edit by event time is a delete."""
    return (
        _get_latest_edits(edits, ["customer_id"])
        .filter(_is_delete())
        .select("customer_id")
    )


class CustomerDimension:
    """The current customer dimension under ``path``.

    Each edited customer's row remembers its deciding edit, and a deleted customer stays as a hidden row.
    An older edit that arrives late can therefore neither overwrite nor revive them.
    """

    SCHEMA = f"{SCHEMAS['sales_customers']}, edit_kind string, edited_at timestamp_ntz, edit_id bigint"

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(spark, path, self.SCHEMA, keys=["customer_id"])

    def initialize(self, customers: DataFrame) -> None:
        """Load the initial customer snapshot as batch 0, including duplicates."""
        self._table.upsert(
            0,
            customers.withColumns(
                dict.fromkeys(("edit_kind", "edited_at", "edit_id"), lit(None))
            ),
        )

    def apply(self, batch_id: int, edits: DataFrame) -> None:
        """Insert, update and delete customers. Batch ids start at 1; batches already applied are skipped."""
        if batch_id < 1:
            raise ValueError(f"Batches of edits are numbered from 1, not {batch_id}")
        if not self._table.is_pending(batch_id):
            return
        incoming = checkpoint(_get_latest_edits(edits, ["customer_id"]))
        existing = self._table.matching(incoming, before=batch_id)
        candidates = existing.unionByName(incoming.rows.select(*existing.columns))
        self._table.upsert(batch_id, _get_latest_edits(candidates, ["customer_id"]))

    def read(self) -> DataFrame:
        """Return the current dimension, with the ``last_edit_id`` of each edited customer."""
        current = self._table.read().filter(~_is_delete())
        return current.select(
            "customer_id", *CONTACT_COLUMNS, col("edit_id").alias("last_edit_id")
        )


def build_customer_history(customers: DataFrame, edits: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history: one row per customer version, with ``valid_from``, ``valid_to`` and ``is_current``.

    The initial version has a null ``valid_from`` and is valid until the first edit. A delete closes a
    version without opening a new one.
    """
    effective_edits = checkpoint(
        _get_latest_edits(edits, ["customer_id", "edited_at"])
    ).rows
    edited_versions = with_next_value(
        effective_edits, "edited_at", ["customer_id"], "valid_to"
    ).filter(~_is_delete())
    first_edits = effective_edits.groupBy("customer_id").agg(
        F.min("edited_at").alias("valid_to")
    )
    distinct_customers = customers.select("customer_id", *CONTACT_COLUMNS).distinct()
    initial_versions = join_skewed(
        distinct_customers, first_edits, ["customer_id"], "left"
    )
    return edited_versions.unionByName(
        initial_versions, allowMissingColumns=True
    ).select(
        "customer_id",
        *CONTACT_COLUMNS,
        col("edited_at").alias("valid_from"),
        "valid_to",
        col("valid_to").isNull().alias("is_current"),
    )


def aggregate_sales_by_state_at_order_time(
    sales_detail: DataFrame, edits: DataFrame
) -> DataFrame:
    """Aggregate sales by year and the customer's state of residence at the start of the order date.

    This is an as-of join done in one sorted pass: sales and address changes are unioned into a timeline
    per customer, and the latest state is forward-filled. Both inputs are first reduced to daily grain, so
    the number of days bounds the window partition size, even for high-volume customers.
    """
    daily_totals = sales_detail.groupBy(
        "customer_id", col("order_date").alias("day"), "customer_state"
    ).agg(F.sum("copies").alias("rows"), F.sum("sales_amount").alias("amount"))
    dated_edits = edits.filter(~_is_delete()).withColumn(
        "day", date_add(to_date("edited_at"), 1)
    )
    # The struct distinguishes a change to a null state from no change at all.
    address_change = struct("state").alias("move")
    address_changes = _get_latest_edits(dated_edits, ["customer_id", "day"]).select(
        "customer_id", "day", address_change
    )

    changes_first_window = Window.partitionBy("customer_id").orderBy(
        "day", col("rows").asc_nulls_first()
    )
    latest_change = last("move", ignorenulls=True).over(
        changes_first_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    timeline = daily_totals.unionByName(
        address_changes, allowMissingColumns=True
    ).withColumn("move", latest_change)
    state = when(col("move").isNull(), col("customer_state")).otherwise(
        col("move.state")
    )
    has_moved = ~col("state").eqNullSafe(col("customer_state"))
    return (
        timeline.filter(col("rows").isNotNull())
        .withColumn("state", state)
        .groupBy(year("day").alias("year"), "state")
        .agg(
            total_units("rows").alias("sale_rows"),
            total_amount("amount").alias("revenue"),
            total_units(when(has_moved, col("rows"))).alias("moved_rows"),
        )
    )
