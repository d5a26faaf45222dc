"""Tests for the full refresh: results against hand-computed values, failure handling and resuming."""

from decimal import Decimal
from pathlib import Path

import pytest

from tests import shops
from tests.support import assert_matches_sql, collect_rows
from tillhouse.plans import (
    baskets,
    baskets_sql,
    customers,
    customers_sql,
    reports,
    warehouse,
)
from tillhouse.sources.csv_files import CsvFolder
from tillhouse.sources.tables import TableFolder
from tillhouse.warehouse.refresh import refresh_warehouse


def refresh(spark, source: str, root: Path, **options):
    folders = (str(root / name) for name in ("staging", "warehouse", "export"))
    return {
        row.table_name: row
        for row in refresh_warehouse(spark, source, *folders, **options).collect()
    }


def read_warehouse_tables(spark, root: Path) -> dict[str, list[tuple]]:
    return {
        name: collect_rows(df)
        for name, df in TableFolder(spark, str(root / "warehouse")).read_all().items()
    }


@pytest.fixture(scope="module")
def refreshed(spark, corner_shop, tmp_path_factory) -> Path:
    root = tmp_path_factory.mktemp("refreshed")
    refresh(spark, corner_shop, root)
    return root


def test_resuming_completed_refresh_returns_original_report(
    spark, corner_shop, refreshed
):
    report = refresh(spark, corner_shop, refreshed, resume=True)
    assert {
        name: (row.row_count, row.amount_total) for name, row in report.items()
    } == {
        "time_dim": (14, None),
        "customer_dim": (10, None),
        "product_dim": (3, None),
        "store_dim": (2, None),
        "sales_fact": (18, 10895),
        "rfm_factless": (14, 10895),
        "rfm_fact": (9, 10895),
    }
    assert all(
        row.exported_rows == row.row_count and row.written_in_attempt == 1
        for row in report.values()
    )


def test_resume_rejects_different_inputs(
    spark, corner_shop, messy_shop, refreshed, tmp_path
):
    with pytest.raises(ValueError, match="another discount_unit"):
        refresh(spark, corner_shop, refreshed, resume=True, discount_unit="fraction")
    folders = str(refreshed / "staging"), str(refreshed / "warehouse"), str(tmp_path)
    with pytest.raises(ValueError, match="another source, export_dir"):
        refresh_warehouse(spark, messy_shop, *folders, resume=True)


def test_rfm_segments_match_hand_computed_values(spark, refreshed):
    rfm_df = (
        TableFolder(spark, str(refreshed / "warehouse"))
        .read("rfm_fact")
        .drop("r_score", "f_score", "m_score")
    )
    assert collect_rows(rfm_df) == [
        (1, 1, 1, Decimal("2595.5"), "3-1-4", "New Customer"),
        (2, 17, 1, 100, "1-1-1", "Lost"),
        (3, 12, 1, 500, "1-1-2", "Lost"),
        (4, 6, 1, Decimal("999.5"), "1-2-3", "Lost"),
        (5, 0, 1, 300, "4-2-1", "Normal"),
        (6, 4, 2, 1500, "2-3-3", "Could be lost"),
        (7, 3, 2, 700, "2-3-2", "Could be lost"),
        (8, 2, 2, 200, "3-4-1", "Loyal Customer"),
        (9, 0, 3, 4000, "4-4-4", "Special Customer"),
    ]


def test_duplicate_customer_doubles_frequency_and_quadruples_monetary(spark, tmp_path):
    extracts = shops.corner_shop()
    extracts["sales_customers"].append(extracts["sales_customers"][8])
    rfm_df = warehouse.rfm_fact(spark, shops.write_extracts(tmp_path, extracts))
    assert collect_rows(
        rfm_df.filter("customer_id = 9").select("frequency", "monetary")
    ) == [(6, 16000)]


def test_csv_exports_match_warehouse_tables(spark, refreshed):
    export = CsvFolder(spark, str(refreshed / "export"))
    tables = TableFolder(spark, str(refreshed / "warehouse")).read_all()
    assert export.names() == list(tables)
    for name, df in tables.items():
        assert collect_rows(export.read(name, df.schema)) == collect_rows(df)


def test_resume_reruns_only_interrupted_task(
    spark, corner_shop, messy_shop, refreshed, tmp_path
):
    def fail_on_rfm_factless(name, _):
        if name == "rfm_factless":
            raise RuntimeError("figures look wrong")

    def list_parts(pattern: str) -> set[Path]:
        return set(tmp_path.glob(f"{pattern}/part-*"))

    refresh(spark, messy_shop, tmp_path)
    old_export = list_parts("export/*")
    with pytest.raises(RuntimeError, match="figures look wrong"):
        refresh(spark, corner_shop, tmp_path, check_fact=fail_on_rfm_factless)
    assert list_parts("export/*") == old_export
    with pytest.raises(RuntimeError, match="has not finished"):
        reports.monthly_sales_kpis(spark, str(tmp_path / "warehouse"))
    completed = list_parts("staging/*") | list_parts("warehouse/*_dim.*")
    failed = list_parts("warehouse/sales_fact.*")

    report = refresh(spark, corner_shop, tmp_path, resume=True)
    assert list_parts("staging/*") | list_parts("warehouse/*_dim.*") == completed
    assert not list_parts("warehouse/sales_fact.*") & failed
    assert {(row.task, row.written_in_attempt) for row in report.values()} == {
        ("dimensions", 1),
        ("facts", 2),
    }
    assert read_warehouse_tables(spark, tmp_path) == read_warehouse_tables(
        spark, refreshed
    )


def test_missing_source_table_fails_before_building_warehouse(spark, tmp_path):
    extracts = shops.corner_shop()
    del extracts["sales_stores"]
    with pytest.raises(Exception, match="sales_stores"):
        refresh(
            spark, shops.append_extracts(tmp_path / "source", extracts, 1), tmp_path
        )
    assert TableFolder(spark, str(tmp_path / "warehouse")).names() == []


def test_source_and_staging_folders_must_differ(spark, corner_shop, tmp_path):
    with pytest.raises(ValueError, match="different folders"):
        refresh_warehouse(
            spark,
            corner_shop,
            f"file:{corner_shop}/",
            str(tmp_path / "w"),
            str(tmp_path / "e"),
        )
    with pytest.raises(ValueError, match="different folders"):
        warehouse.stage_tables(spark, corner_shop, output_dir=corner_shop)


def test_jobs_return_same_results_on_materialized_warehouse(
    spark, corner_shop, refreshed
):
    warehouse_dir = str(refreshed / "warehouse")
    assert_matches_sql(
        customers.rfm_by_store(spark, warehouse_dir),
        corner_shop,
        customers_sql.RFM_BY_STORE,
    )
    assert_matches_sql(
        baskets.frequent_itemsets(spark, warehouse_dir),
        corner_shop,
        baskets_sql.FREQUENT_ITEMSETS,
    )
    assert {
        row.revenue
        for row in reports.business_dashboard_extracts(spark, warehouse_dir).collect()
    } == {10895}
