"""Audit jobs that reconcile the source tables with the sales fact table."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans.workspace import Workspace
from tillhouse.warehouse import audits, star


def sales_fact_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the quarantine table with the order lines rejected from the sales fact and the reason for each."""
    workspace = Workspace(spark, data_dir, output_dir)
    return workspace.output.store(
        "sales_fact_rejects", audits.get_rejected_lines(workspace.tables)
    )


def repeated_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys and count the fact rows affected by each."""
    workspace = Workspace(spark, data_dir)
    return audits.find_duplicate_keys(workspace.tables, workspace.line_partitions)


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly revenue between the source order lines and the sales fact."""
    return audits.reconcile_revenue(Workspace(spark, data_dir).tables)


def discount_unit_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which stores appear to enter discounts as fractions rather than percentages, with revenue under each unit."""
    return audits.audit_discount_units(Workspace(spark, data_dir).sales)


def quarter_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the late-arriving revenue that missed the quarter-close refresh, per store and quarter."""
    return audits.compute_quarterly_restatement(Workspace(spark, data_dir).sales_detail)


def deduplicated_sales_fact(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite a separate, deduplicated sales fact in which duplicate rows and keys do not inflate revenue."""
    workspace = Workspace(spark, data_dir, output_dir)
    source = audits.deduplicate_tables(workspace.tables)
    dims = star.dimensions(source)
    fact = star.sales_fact(
        source.orders, source.order_items, dims, partitions=workspace.line_partitions
    )
    return workspace.output.store("deduplicated_sales_fact", fact)
