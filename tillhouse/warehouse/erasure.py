"""Erase deleted customers from the warehouse and its export, keeping their sales as anonymized revenue."""

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, count, lit, when

from tillhouse.functions.money import total_units
from tillhouse.operators.checkpoints import Checkpoint, checkpoint
from tillhouse.session import apply_sales_settings, run_concurrently
from tillhouse.sources import files
from tillhouse.sources.csv_files import CsvFolder
from tillhouse.sources.tables import TableFolder, create_report_df
from tillhouse.warehouse.customer_edits import get_deleted_customers
from tillhouse.warehouse.refresh import require_consistent

TABLES_TO_DELETE_FROM = ("customer_dim", "rfm_factless", "rfm_fact")
TABLES_TO_ANONYMIZE = ("sales_fact",)

REPORT_SCHEMA = (
    "table_name string, erased_customers bigint, removed_rows bigint, anonymized_rows bigint, row_count bigint, "
    "remaining_customers bigint, exported_rows bigint"
)


def erase_customers(edits: DataFrame, warehouse_dir: str, export_dir: str) -> DataFrame:
    """Erase customers whose latest edit is a delete, and report the erased and remaining counts per table.

    Their rows are deleted from the customer and RFM tables, and ``customer_id`` is set to null on their sales.
    RFM scores are not recomputed. Each table and its export are overwritten, leaving no earlier version in
    either directory, then read back to verify that no erased id remains. The operation is idempotent and safe
    to rerun after an interruption.

    The source and the staging area are not modified, so the erasure must be rerun after the next refresh.
    A compressed export stays compressed; an uncompressed one accounts for most of the data written.
    """
    spark = edits.sparkSession
    warehouse = TableFolder(spark, warehouse_dir)
    export = CsvFolder.as_found(spark, export_dir)
    require_consistent(warehouse)
    apply_sales_settings(
        spark, input_bytes=files.size_in_bytes(spark, warehouse.location("sales_fact"))
    )
    erased = checkpoint(get_deleted_customers(edits).withColumn("is_erased", lit(True)))

    def erase_from_table(name: str) -> tuple:
        warehouse.finish_replacing(name)
        df = warehouse.read(name)
        counts_before = _count_rows_and_customers(df, erased)
        stored_df = warehouse.store(
            name,
            (
                _remove_erased_customers
                if name in TABLES_TO_DELETE_FROM
                else _anonymize_erased_customers
            )(df, erased),
        )
        export.replace_all({name: stored_df})

        counts_after = _count_rows_and_customers(stored_df, erased)
        export_counts = _count_rows_and_customers(export.read(name, df.schema), erased)
        if counts_after.erased_rows or export_counts != counts_after:
            raise RuntimeError(
                f"{name} was not erased as it should be: stored {counts_after}, exported {export_counts}"
            )
        affected_counts = (
            (counts_before.erased_rows, 0)
            if name in TABLES_TO_DELETE_FROM
            else (0, counts_before.erased_rows)
        )
        return (
            name,
            counts_before.erased_customers,
            *affected_counts,
            counts_after.rows,
            counts_after.customers,
            export_counts.rows,
        )

    return create_report_df(
        spark,
        run_concurrently(
            spark, erase_from_table, TABLES_TO_DELETE_FROM + TABLES_TO_ANONYMIZE
        ),
        REPORT_SCHEMA,
    )


def _remove_erased_customers(rows: DataFrame, erased: Checkpoint) -> DataFrame:
    return rows.join(erased.lookup(), "customer_id", "left_anti").select(*rows.columns)


def _anonymize_erased_customers(rows: DataFrame, erased: Checkpoint) -> DataFrame:
    masked_id = when(col("is_erased").isNull(), col("customer_id"))
    return (
        rows.join(erased.lookup(), "customer_id", "left")
        .withColumn("customer_id", masked_id)
        .select(*rows.columns)
    )


def _count_rows_and_customers(rows: DataFrame, erased: Checkpoint) -> Row:
    """Count a table's ``rows`` and distinct ``customers``, both in total and for erased customers."""
    return (
        rows.groupBy("customer_id")
        .count()
        .join(erased.lookup(), "customer_id", "left")
        .agg(
            total_units("count").alias("rows"),
            count("customer_id").alias("customers"),
            total_units(when(col("is_erased"), col("count"))).alias("erased_rows"),
            count("is_erased").alias("erased_customers"),
        )
        .first()
    )
