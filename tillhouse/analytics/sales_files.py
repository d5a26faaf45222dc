"""Market basket analysis of a sales CSV file or directory, such as an export of the sales fact table."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    get,
    lit,
    nullif,
    struct,
    when,
)

from tillhouse.analytics.baskets import mine_baskets
from tillhouse.analytics.uploads import REQUIRED_COLUMNS
from tillhouse.functions.ratios import as_share
from tillhouse.operators import rules
from tillhouse.operators.checkpoints import checkpoint
from tillhouse.operators.itemsets import collect_baskets
from tillhouse.operators.joins import join_group_summary
from tillhouse.operators.ranking import preview, with_running_totals
from tillhouse.session import apply_job_settings, new_scratch_path
from tillhouse.sources import files
from tillhouse.sources.csv_files import read_csv_records
from tillhouse.sources.tables import TableFolder


class SalesFile(NamedTuple):
    """A parsed sales file: valid ``lines``, ``quarantined`` records with reasons, and the total record count."""

    lines: DataFrame
    quarantined: DataFrame
    records: int


def read_sales_file(spark: SparkSession, path: str) -> SalesFile:
    """Parse the file once. If ``order_id`` or ``category_name`` is missing, raise a ``ValueError`` naming it.

    Values are kept as untrimmed strings. A record without a category still contributes to the order count.
    """
    apply_job_settings(spark, input_bytes=files.size_in_bytes(spark, path))
    header, records = read_csv_records(spark, path)
    if missing := [name for name in REQUIRED_COLUMNS if name not in header]:
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}")
    value_cols = {
        name: nullif(get("fields", header.index(name)), lit(""))
        for name in REQUIRED_COLUMNS
    }
    reason = when(col("fields").isNull(), "malformed").when(
        value_cols["order_id"].isNull(), "keyless"
    )
    error_details = when(
        reason.isNotNull(), struct("file", reason.alias("reason"), "record")
    )
    parsed = checkpoint(
        records.withColumns({**value_cols, "fault": error_details}).select(
            *value_cols, "fault"
        )
    )
    is_valid = col("fault").isNull()
    return SalesFile(
        parsed.rows.filter(is_valid).drop("fault"),
        parsed.rows.filter(~is_valid).select("fault.*"),
        parsed.count,
    )


def mine_sales_file(
    spark: SparkSession,
    path: str,
    output_dir: str | None = None,
    min_support: float = 0.2,
    min_confidence: float = 0.2,
) -> DataFrame:
    """Return a sales file's association rules with their counts, an ``is_strong`` flag and the file's record count.

    Writes the quarantined records, baskets, frequent itemsets, rules and the graph of strong rules.
    Any of these tables may be empty.
    """
    thresholds = as_share(min_support, "min_support"), as_share(
        min_confidence, "min_confidence"
    )
    sales = read_sales_file(spark, path)
    output = TableFolder(spark, output_dir or new_scratch_path(spark))
    analysis = mine_baskets(
        output.store("baskets", collect_baskets(sales.lines)), *thresholds
    )
    stored_rules = analysis.store(output, quarantined_records=sales.quarantined)
    return stored_rules.withColumns(
        {"is_strong": rules.is_strong(), "records": lit(sales.records).cast("bigint")}
    )


def preview_one_hot(spark: SparkSession, path: str, limit: int = 5) -> DataFrame:
    """Preview the one-hot encoding of a sales file's first ``limit`` orders, with one row per order and category.

    Includes every category in the file, each with its ``position`` in code-point order. The orders with the
    lowest ids are selected, and ids must be integers.
    """
    lines = read_sales_file(spark, path).lines.withColumn(
        "order_id", col("order_id").cast("bigint")
    )
    categories = with_running_totals(
        lines.select("category_name").dropna().distinct(), ["category_name"], {}
    )
    preview_orders = checkpoint(
        preview(lines.select("order_id").distinct(), ["order_id"], limit)
    )
    purchases = (
        lines.join(preview_orders.lookup(), "order_id")
        .distinct()
        .withColumn("in_basket", lit(True))
    )
    cells = join_group_summary(
        categories, preview_orders.rows.agg(collect_list("order_id").alias("orders"))
    ).select(
        explode("orders").alias("order_id"),
        col("position").cast("int"),
        "category_name",
    )
    one_hot = cells.join(purchases, list(REQUIRED_COLUMNS), "left").fillna(
        False, "in_basket"
    )
    return one_hot.select(*cells.columns, "in_basket")
