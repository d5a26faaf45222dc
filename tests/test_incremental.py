"""Tests that incremental loads produce the same tables regardless of cutoffs, reruns or interruptions."""

from datetime import date

import pytest

from tests import shops
from tests.support import assert_matches_sql, interrupted_before, collect_rows
from tillhouse.plans import (
    customers,
    customers_sql,
    incremental,
    incremental_sql,
    warehouse_sql,
)
from tillhouse.plans.workspace import Workspace
from tillhouse.session import session_settings
from tillhouse.sources.tables import TableFolder
from tillhouse.warehouse.incremental import get_sales_completed_between

MANY_CUTOFFS = [
    date(2022, 1, 1),
    date(2024, 1, 1),
    date(2024, 1, 2),
    date(2024, 7, 1),
    date(2030, 1, 1),
]


@pytest.mark.parametrize(
    "job, marker, statement",
    [
        (
            incremental.sales_fact_incremental,
            "/sales_fact/_batches/2.",
            incremental_sql.SALES_FACT_INCREMENTAL,
        ),
        (
            incremental.customer_days_upsert,
            "/_batches/2.",
            incremental_sql.CUSTOMER_DAYS_UPSERT,
        ),
        (
            incremental.customer_dim_upsert,
            "/_batches/2.",
            incremental_sql.CUSTOMER_DIM_UPSERT,
        ),
    ],
    ids=["sales fact", "customer days", "customer dimension"],
)
def test_incremental_load_is_resumable_and_idempotent(
    spark, messy_shop, tmp_path, job, marker, statement
):
    with interrupted_before(marker):
        job(spark, messy_shop, str(tmp_path))
    for _ in range(2):
        assert_matches_sql(job(spark, messy_shop, str(tmp_path)), messy_shop, statement)


def test_recorded_at_filter_is_pushed_down_to_every_order_scan(
    spark, messy_shop, capsys
):
    workspace = Workspace(spark, messy_shop)
    tables = workspace.tables
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        get_sales_completed_between(
            tables.orders, tables.order_items, workspace.dims, *MANY_CUTOFFS[2:4]
        ).explain()
    scans = [
        line
        for line in capsys.readouterr().out.splitlines()
        if "FileScan" in line and "sales_order" in line
    ]
    assert scans and all("LessThan(recorded_at," in scan for scan in scans)


def test_sales_fact_is_independent_of_cutoffs(spark, messy_shop):
    fact_df = incremental.sales_fact_incremental(
        spark, messy_shop, cutoffs=MANY_CUTOFFS
    )
    assert_matches_sql(fact_df.drop("load_no"), messy_shop, warehouse_sql.SALES_FACT)


def test_customer_dimension_is_independent_of_cutoffs(spark, messy_shop):
    dimension_df = incremental.customer_dim_upsert(
        spark, messy_shop, cutoffs=MANY_CUTOFFS
    )
    assert_matches_sql(dimension_df, messy_shop, incremental_sql.CUSTOMER_DIM_UPSERT)


def test_current_segments_include_sales_on_max_date(spark, tmp_path):
    extracts = shops.corner_shop()
    order_id, customer_id, _, *rest = extracts["sales_orders"][2]
    extracts["sales_orders"][2] = (order_id, customer_id, date.max, *rest)
    data_dir = shops.write_extracts(tmp_path, extracts)
    assert_matches_sql(
        customers.rfm_segment_migration(spark, data_dir),
        data_dir,
        customers_sql.RFM_SEGMENT_MIGRATION,
    )


def test_backfill_overwrites_only_target_refresh_date(
    spark, messy_shop, corner_shop, tmp_path
):
    refresh_date = date(2024, 7, 1)
    columns = customers.rfm_quarterly_history(spark, messy_shop, str(tmp_path)).columns
    rerun_df = customers.rfm_quarterly_history(
        spark, corner_shop, str(tmp_path), first=refresh_date, last=refresh_date
    )
    history_df = TableFolder(spark, str(tmp_path)).read("rfm_history").select(*columns)
    assert len(collect_rows(rerun_df)) == 9
    assert collect_rows(
        history_df.filter(history_df.refresh_date == refresh_date)
    ) == collect_rows(rerun_df)
    other_dates_sql = (
        f"{customers_sql.RFM_QUARTERLY_HISTORY} WHERE refresh_date <> '{refresh_date}'"
    )
    assert_matches_sql(
        history_df.filter(history_df.refresh_date != refresh_date),
        messy_shop,
        other_dates_sql,
    )
