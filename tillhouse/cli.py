"""Command-line entry point for ``python -m tillhouse`` and spark-submit."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics.sales_files import mine_sales_file, preview_one_hot
from tillhouse.functions.money import DISCOUNT_UNITS
from tillhouse.operators.rules import describe_rules
from tillhouse.plans import (
    audits,
    baskets,
    customers,
    incremental,
    models,
    products,
    reports,
    steps,
    streams,
    warehouse,
)
from tillhouse.session import build_session
from tillhouse.sources.jdbc import SourceDatabase
from tillhouse.sources.retail import read_extract
from tillhouse.sources.tables import TableFolder
from tillhouse.warehouse.diff import diff_warehouses
from tillhouse.warehouse.erasure import erase_customers
from tillhouse.warehouse.refresh import refresh_warehouse

JOB_MODULES = (
    warehouse,
    audits,
    incremental,
    reports,
    customers,
    baskets,
    products,
    models,
    streams,
    steps,
)


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all runnable jobs, keyed by name."""
    return {
        name: job
        for module in JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def refresh(
    spark: SparkSession, source: str, jdbc_options: Path | None, **settings: Any
) -> DataFrame:
    """Refresh the warehouse from a database or a directory of extracts."""
    if source.startswith("jdbc:"):
        options = json.loads(jdbc_options.read_text()) if jdbc_options else {}
        return refresh_warehouse(
            spark, SourceDatabase(spark, source, options), **settings
        )
    return refresh_warehouse(spark, source, **settings)


def mine_csv(spark: SparkSession, path: str, **settings: Any) -> DataFrame:
    """Mine association rules from a CSV file or directory, such as the exported sales fact table."""
    return describe_rules(mine_sales_file(spark, path, **settings)).select(
        "description"
    )


def erase(
    spark: SparkSession, extracts_dir: str, warehouse_dir: str, export_dir: str
) -> DataFrame:
    """Erase accounts marked as deleted in the customer edits from the warehouse and its export."""
    edits_df = read_extract(TableFolder(spark, extracts_dir), "sales_customer_edits")
    return erase_customers(edits_df, warehouse_dir, export_dir)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillhouse", description="Retail warehouse and analytics jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")

    def add_command(handler: Callable[..., DataFrame]) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            handler.__name__,
            help=handler.__doc__.splitlines()[0],
            description=handler.__doc__,
        )
        command.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="rows of the result to print",
        )
        command.add_argument(
            "--save",
            metavar="PATH",
            help="a new folder for the whole result, as Parquet",
        )
        command.set_defaults(run=handler)
        return command

    command = add_command(refresh)
    command.add_argument("source", help="a JDBC URL or a folder of Parquet extracts")
    for dir_arg in ("staging_dir", "warehouse_dir", "export_dir"):
        command.add_argument(dir_arg)
    command.add_argument(
        "--jdbc-options",
        type=Path,
        metavar="FILE",
        help="JSON with the user, password and so on",
    )
    command.add_argument(
        "--resume",
        action="store_true",
        help="continue the latest refresh where it stopped",
    )
    command.add_argument(
        "--discount-unit", choices=list(DISCOUNT_UNITS), default="percent"
    )

    command = add_command(mine_csv)
    command.add_argument("path")
    _add_parameter_options(command, mine_sales_file)

    for handler in (preview_one_hot, diff_warehouses, erase):
        command = add_command(handler)
        for name, parameter in list(inspect.signature(handler).parameters.items())[1:]:
            if parameter.default is parameter.empty:
                command.add_argument(name)
        _add_parameter_options(command, handler)

    for job in jobs().values():
        command = add_command(job)
        command.add_argument(
            "data_dir", help="a folder of source extracts, or a warehouse"
        )
        _add_parameter_options(command, job)
    return parser


def _add_parameter_options(
    command: argparse.ArgumentParser, function: Callable
) -> None:
    """Add a CLI option for each parameter with a default, inferring its type from the default value."""
    for name, parameter in inspect.signature(function).parameters.items():
        default = parameter.default
        if default is parameter.empty:
            continue
        is_list = isinstance(default, tuple)
        value_type = type(default[0] if is_list else default)
        command.add_argument(
            f"--{name.replace('_', '-')}",
            type={date: date.fromisoformat, type(None): str}.get(
                value_type, value_type
            ),
            nargs="*" if is_list else None,
            default=default,
            help=(
                None
                if default is None
                else f"default: {' '.join(map(str, default)) if is_list else default}"
            ),
        )


def main(argv: Sequence[str] | None = None) -> None:
    args = vars(_build_parser().parse_args(argv))
    handler, rows_to_show, save_path = (
        args.pop(name) for name in ("run", "show", "save")
    )
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    result_df = handler(spark, **args)
    if save_path:
        result_df.write.parquet(save_path)
        result_df = spark.read.parquet(save_path)
    result_df.show(rows_to_show, truncate=False)
