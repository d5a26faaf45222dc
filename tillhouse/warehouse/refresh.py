"""Full refresh: stage the source, rebuild dimensions and facts, and export the warehouse."""

import hashlib
import json
import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import cache
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.session import apply_sales_settings
from tillhouse.sources import files
from tillhouse.sources.csv_files import CsvFolder
from tillhouse.sources.jdbc import SourceDatabase
from tillhouse.sources.retail import TABLE_NAMES, RetailTables
from tillhouse.sources.tables import TableFolder, create_report_df
from tillhouse.warehouse import rfm, staging, star

logger = logging.getLogger(__name__)

LOG_FOLDER = "_refreshes"

REPORT_SCHEMA = (
    "table_name string, task string, written_in_attempt int, row_count bigint, exported_rows bigint, "
    "amount_total decimal(38,6)"
)

# Metrics for each table a task wrote: row_count and, optionally, amount_total.
WriteMetrics = dict[str, dict[str, Any]]
FactCheck = Callable[[str, DataFrame], None]


def refresh_warehouse(
    spark: SparkSession,
    source: str | SourceDatabase,
    staging_dir: str,
    warehouse_dir: str,
    export_dir: str,
    resume: bool = False,
    discount_unit: str = "percent",
    check_fact: FactCheck | None = None,
) -> DataFrame:
    """Run the staging, dimensions, facts and export tasks in order, and report on each warehouse table.

    ``source`` is either a database, whose base tables are all staged, or a directory with the seven extracts.

    The first task failure stops the refresh and its error is raised. Completed tasks are recorded in the
    warehouse. With ``resume``, the latest refresh continues: completed tasks are skipped and the interrupted
    task is rerun from the start, overwriting its partial output. Each task reads only the persisted output of
    earlier tasks, so a restart can begin at any of them. A refresh can only be resumed with its original
    source, directories and discount unit.
    """
    files.require_distinct_folders(
        spark,
        staging_dir,
        warehouse_dir,
        *([source] if isinstance(source, str) else []),
    )
    staging_area = TableFolder(spark, staging_dir)
    warehouse = TableFolder(spark, warehouse_dir)

    @cache
    def read_staged_tables() -> RetailTables:
        return RetailTables.conformed(staging_area.read_all(TABLE_NAMES.values()))

    settings = {
        "source": _get_source_id(spark, source),
        "staging_dir": files.qualify_path(spark, staging_dir),
        "export_dir": files.qualify_path(spark, export_dir),
        "discount_unit": discount_unit,
    }
    log = RefreshLog.start(warehouse, resume, settings)
    log.run("staging", lambda: _stage_source(source, staging_area))
    order_items_bytes = files.size_in_bytes(
        spark, staging_area.location("sales_order_items")
    )
    apply_sales_settings(spark, input_bytes=order_items_bytes)

    def run_facts_task() -> WriteMetrics:
        tables = read_staged_tables()
        partitions = star.line_partitions(
            tables.orders, tables.order_items, order_items_bytes
        )
        return build_facts(tables, warehouse, discount_unit, check_fact, partitions)

    build_records = {
        "dimensions": log.run(
            "dimensions", lambda: build_dimensions(read_staged_tables(), warehouse)
        ),
        "facts": log.run("facts", run_facts_task),
    }
    export_record = log.run(
        "export",
        lambda: _to_write_metrics(
            staging.export_warehouse(warehouse, CsvFolder(spark, export_dir))
        ),
    )
    report_rows = [
        (
            name,
            task,
            record.attempt,
            metrics["row_count"],
            export_record.tables[name]["row_count"],
            metrics.get("amount_total"),
        )
        for task, record in build_records.items()
        for name, metrics in record.tables.items()
    ]
    return create_report_df(spark, report_rows, REPORT_SCHEMA)


def _get_source_id(spark: SparkSession, source: str | SourceDatabase) -> str:
    if isinstance(source, SourceDatabase):
        # The URL may contain a password, so record only its hash.
        return hashlib.sha256(source.url.encode()).hexdigest()
    return files.qualify_path(spark, source)


def _stage_source(
    source: str | SourceDatabase, staging_area: TableFolder
) -> WriteMetrics:
    if isinstance(source, SourceDatabase):
        tables = source.read_all()
    else:
        tables = TableFolder(staging_area.spark, source).read_all(TABLE_NAMES.values())
    # Fail fast on a missing source table; otherwise the stale copy from the previous refresh would be used.
    RetailTables.conformed(tables)
    return _to_write_metrics(staging.stage_tables(tables, staging_area))


def build_dimensions(tables: RetailTables, warehouse: TableFolder) -> WriteMetrics:
    """Rebuild and overwrite the four dimension tables."""
    return _to_write_metrics(warehouse.replace_all(star.dimensions(tables).by_name()))


def build_facts(
    tables: RetailTables,
    warehouse: TableFolder,
    discount_unit: str = "percent",
    check_fact: FactCheck | None = None,
    partitions: int | None = None,
) -> WriteMetrics:
    """Rebuild and overwrite the three fact tables, each from the persisted output of the previous one.

    ``check_fact`` is called with each table's name and DataFrame right after it is written. It can raise
    to keep invalid data out of downstream tables and the export.
    """
    write_metrics: WriteMetrics = {}

    def write_fact(
        name: str, df: DataFrame, amount_column: str, **metrics: Column
    ) -> DataFrame:
        write_metrics[name] = warehouse.replace(
            name, df, amount_total=F.sum(amount_column), **metrics
        )
        stored_df = warehouse.read(name, df.schema)
        if check_fact:
            check_fact(name, stored_df)
        return stored_df

    dims = star.Dimensions(**warehouse.read_all(star.Dimensions._fields))
    sales = star.sales_fact(
        tables.orders, tables.order_items, dims, discount_unit, partitions
    )
    # Sorting by date within partitions enables data skipping via Parquet statistics, without a shuffle.
    sales = sales.sortWithinPartitions("order_date")
    sales = write_fact(
        "sales_fact", sales, "sales_amount", latest_sale=F.max("order_date")
    )
    anchor_date = write_metrics["sales_fact"]["latest_sale"]
    daily_revenue = write_fact(
        "rfm_factless", rfm.customer_days(sales, anchor_date), "revenue_per_order"
    )
    write_fact(
        "rfm_fact",
        rfm.rfm_fact(daily_revenue, dims.customer_dim, anchor_date),
        "monetary",
    )
    return write_metrics


def _to_write_metrics(row_counts: Mapping[str, int]) -> WriteMetrics:
    return {name: {"row_count": count} for name, count in row_counts.items()}


@dataclass(frozen=True)
class TaskRecord:
    attempt: int
    tables: WriteMetrics


@dataclass(frozen=True)
class RefreshLog:
    """Persistent log of one refresh: its settings, plus one file per attempt and per completed task."""

    spark: SparkSession
    folder: str
    attempt: int

    @classmethod
    def start(
        cls, warehouse: TableFolder, resume: bool, settings: Mapping[str, str]
    ) -> "RefreshLog":
        """Start the next attempt of the latest refresh when resuming, or the first attempt of a new one."""
        spark = warehouse.spark
        log_root = files.child(warehouse.path, LOG_FOLDER)
        latest_refresh_no = _get_max_file_number(spark, log_root, ".refresh")
        folder = files.child(
            log_root,
            f"{latest_refresh_no if resume and latest_refresh_no else latest_refresh_no + 1}.refresh",
        )
        settings_path = files.child(folder, "settings")
        if not files.exists(spark, settings_path):
            files.create_text(spark, settings_path, json.dumps(settings))
        original_settings = json.loads(files.read_text(spark, settings_path))
        if changed_settings := [
            name
            for name, value in settings.items()
            if original_settings.get(name) != value
        ]:
            raise ValueError(
                f"The refresh to resume had another {', '.join(changed_settings)}; start a new one instead"
            )
        attempt = _get_max_file_number(spark, folder, ".attempt") + 1
        files.create_text(
            spark,
            files.child(folder, f"{attempt}.attempt"),
            spark.sparkContext.applicationId,
        )
        return cls(spark, folder, attempt)

    def run(self, task: str, task_fn: Callable[[], WriteMetrics]) -> TaskRecord:
        """Run a task unless it has already completed, and return the record of its successful attempt."""
        path = files.child(self.folder, f"{task}.json")
        if files.exists(self.spark, path):
            logger.info("Skipping %s, which has finished", task)
        else:
            logger.info("Starting %s in attempt %d", task, self.attempt)
            record = {"attempt": self.attempt, "tables": task_fn()}
            files.create_text(self.spark, path, json.dumps(record, default=str))
        return TaskRecord(**json.loads(files.read_text(self.spark, path)))


def require_consistent(warehouse: TableFolder) -> None:
    """Refuse a warehouse if the last refresh that began to replace its tables has not finished with them."""
    spark = warehouse.spark
    log_root = files.child(warehouse.path, LOG_FOLDER)
    for refresh_no in range(_get_max_file_number(spark, log_root, ".refresh"), 0, -1):
        completed_tasks = files.list_stems(
            spark, files.child(log_root, f"{refresh_no}.refresh"), ".json"
        )
        if "facts" in completed_tasks:
            return
        if "staging" in completed_tasks:
            raise RuntimeError(
                f"A refresh of {warehouse.path} has not finished; wait for it or resume it"
            )


def _get_max_file_number(spark: SparkSession, folder: str, suffix: str) -> int:
    stems = (
        files.list_stems(spark, folder, suffix) if files.exists(spark, folder) else []
    )
    return max(map(int, stems), default=0)
