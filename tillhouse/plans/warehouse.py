"""Jobs that stage the source data, build the warehouse tables and export them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tillhouse.functions.dates import date_key
from tillhouse.operators.joins import union_all
from tillhouse.plans.workspace import Workspace
from tillhouse.sources import files, tables
from tillhouse.sources.csv_files import CsvFolder
from tillhouse.sources.retail import TABLE_NAMES
from tillhouse.sources.tables import TableFolder
from tillhouse.warehouse import refresh, rfm, staging, star


def warehouse_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage the extracts, rebuild and export all warehouse tables, and report row counts and totals per table."""
    report = _run_refresh(Workspace(spark, data_dir, output_dir))
    return report.select("table_name", "row_count", "exported_rows", "amount_total")


class _SimulatedFailure(Exception):
    pass


def warehouse_refresh_restart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Simulate a refresh failure after writing the sales fact, resume, and report which attempt wrote each table."""

    def simulate_failure(table_name: str, _: DataFrame) -> None:
        raise _SimulatedFailure(f"Stopped after storing {table_name}")

    workspace = Workspace(spark, data_dir, output_dir)
    try:
        _run_refresh(workspace, check_fact=simulate_failure)
    except _SimulatedFailure:
        pass
    return _run_refresh(workspace, resume=True).drop("amount_total")


def _run_refresh(workspace: Workspace, **options) -> DataFrame:
    output_paths = map(workspace.output_path, ("staging", "warehouse", "export"))
    return refresh.refresh_warehouse(
        workspace.spark, workspace.data.path, *output_paths, **options
    )


def load_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the staging tables for the seven extracts and report the row count of each."""
    workspace = Workspace(spark, data_dir, output_dir)
    return tables.build_load_report(
        spark,
        staging.stage_tables(
            _read_extracts(workspace, workspace.output), workspace.output
        ),
    )


def stage_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the staging tables for the seven extracts and profile every staged column."""
    workspace = Workspace(spark, data_dir, output_dir)
    row_counts = staging.stage_tables(
        _read_extracts(workspace, workspace.output), workspace.output
    )
    return staging.profile_columns(workspace.output.read_all(row_counts)).drop(
        "distinct_count"
    )


def stage_via_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage the extracts via CSV files and profile every staged column to show the round trip is lossless."""
    workspace = Workspace(spark, data_dir, output_dir)
    staging_folder = TableFolder(spark, workspace.output_path("staging"))
    transfer_folder = CsvFolder(spark, workspace.output_path("transfer"))
    row_counts = staging.stage_via_csv(
        _read_extracts(workspace, staging_folder), transfer_folder, staging_folder
    )
    return staging.profile_columns(staging_folder.read_all(row_counts))


def _read_extracts(
    workspace: Workspace, destination: TableFolder
) -> dict[str, DataFrame]:
    files.require_distinct_folders(
        workspace.spark, workspace.data.path, destination.path
    )
    return workspace.data.read_all(TABLE_NAMES.values())


def time_dim(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the time dimension and return it with a numeric date key."""
    workspace = Workspace(spark, data_dir, output_dir)
    time_dim_df = workspace.output.store(
        "time_dim", star.time_dim(workspace.extract("sales_orders"))
    )
    return time_dim_df.withColumn("date_key", date_key("order_date"))


def customer_dim(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replace the customer dimension with the accounts as they were registered."""
    workspace = Workspace(spark, data_dir, output_dir)
    return workspace.output.store(
        "customer_dim", star.customer_dim(workspace.extract("sales_customers"))
    )


def product_dim(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the product dimension with products joined to their brand and category names."""
    workspace = Workspace(spark, data_dir, output_dir)
    sources = map(
        workspace.extract,
        ("production_products", "production_brands", "production_categories"),
    )
    return workspace.output.store("product_dim", star.product_dim(*sources))


def store_dim(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the store dimension."""
    workspace = Workspace(spark, data_dir, output_dir)
    return workspace.output.store(
        "store_dim", star.store_dim(workspace.extract("sales_stores"))
    )


def replace_dimensions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite all four dimensions concurrently and report the row count of each."""
    workspace = Workspace(spark, data_dir, output_dir)
    return tables.build_load_report(
        spark, workspace.output.replace_all(star.dimensions(workspace.tables).by_name())
    )


def sales_fact(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    discount_unit: str = "percent",
) -> DataFrame:
    """Overwrite the sales fact table: one row per order line that matches an order and all dimensions."""
    workspace = Workspace(spark, data_dir, output_dir)
    source = workspace.tables
    dims = star.dimensions(source)
    fact = star.sales_fact(
        source.orders,
        source.order_items,
        dims,
        discount_unit,
        workspace.line_partitions,
    )
    return workspace.output.store("sales_fact", fact)


def customer_days(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite ``rfm_factless`` with revenue and recency per customer and order date."""
    workspace = Workspace(spark, data_dir, output_dir)
    return workspace.output.store("rfm_factless", rfm.customer_days(workspace.sales))


def rfm_fact(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite ``rfm_fact`` with each buyer's measures, quartile scores and segment."""
    workspace = Workspace(spark, data_dir, output_dir)
    scored_df = rfm.rfm_fact(
        rfm.aggregate_daily_revenue(workspace.sales), workspace.dims.customer_dim
    )
    return workspace.output.store("rfm_fact", scored_df)


def warehouse_scan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Scan every warehouse table and return its column names and row count."""
    warehouse_tables = _get_or_build_warehouse(
        Workspace(spark, data_dir, output_dir)
    ).read_all()
    return union_all(
        df.agg(
            lit(name).alias("table_name"),
            lit(df.columns).alias("columns"),
            count("*").alias("row_count"),
        )
        for name, df in warehouse_tables.items()
    )


def export_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export every warehouse table as CSV with a header and report the row count of each."""
    workspace = Workspace(spark, data_dir, output_dir)
    export_folder = CsvFolder(spark, workspace.output_path("export"))
    return tables.build_load_report(
        spark,
        staging.export_warehouse(_get_or_build_warehouse(workspace), export_folder),
    )


def export_warehouse_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    read_back: str = "customer_dim",
) -> DataFrame:
    """Export every warehouse table as CSV with a header, save the row counts, and read one export back."""
    workspace = Workspace(spark, data_dir, output_dir)
    warehouse = _get_or_build_warehouse(workspace)
    export_folder = CsvFolder(spark, workspace.output_path("export"))
    workspace.output.replace(
        "export_report",
        tables.build_load_report(
            spark, staging.export_warehouse(warehouse, export_folder)
        ),
    )
    return export_folder.read(read_back, warehouse.read(read_back).schema)


def _get_or_build_warehouse(workspace: Workspace) -> TableFolder:
    """Return the data folder if it is already a warehouse; otherwise build one from its extracts."""
    if workspace.is_warehouse:
        return workspace.data
    warehouse = TableFolder(workspace.spark, workspace.output_path("warehouse"))
    refresh.build_dimensions(workspace.tables, warehouse)
    refresh.build_facts(workspace.tables, warehouse)
    return warehouse
