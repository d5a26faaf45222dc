"""Tests for audits and reports against hand-computed values for the 20-order `corner_shop` dataset."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tests import shops
from tests.support import assert_same_rows, collect_rows
from tillhouse.operators.rules import with_significance
from tillhouse.plans import audits, customers, reports, warehouse

TOTAL = 10895

# Each case is (job, filter condition on its output, expected rows).
CASES = [
    (
        audits.sales_fact_rejects,
        "true",
        [
            (16, 19, 1, "no_customer", 1000),
            (17, 20, 1, "no_store", 1000),
            (18, 21, 1, "no_date", 1000),
            (20, 22, 4, "no_brand", 50),
        ],
    ),
    (
        audits.discount_unit_audit,
        "true",
        [(1, 12, 1, 0, 1, 7396, 7000), (2, 6, 2, 0, 0, 3499, 3400)],
    ),
    (
        audits.quarter_restatement,
        "store_id = 2 AND year(quarter_start) = 2024",
        [
            (2, date(2024, 1, 1), 0, 700, 700, 2),
            (2, date(2024, 4, 1), 0, 1799.5, 1799.5, 3),
        ],
    ),
    (
        reports.sales_cube,
        "rolled_up IN (3, 7)",
        [
            (3, 2023, None, None, 2599.5, 4, 4, 4),
            (3, 2024, None, None, 8295.5, 18, 11, 6),
            (7, None, None, None, TOTAL, 22, 15, 9),
        ],
    ),
    (
        reports.monthly_sales_kpis,
        "month >= '2024-04-01'",
        [
            (date(2024, 4, 1), 1100, 2, 2, 550.0, 0, 0),
            (date(2024, 5, 1), 2595.5, 2, 1, 1297.75, 1, 2595.5),
            (date(2024, 6, 1), 2300, 2, 2, 1150.0, 1, 300),
        ],
    ),
    (
        reports.store_sales_growth,
        "year(quarter_start) = 2024",
        [
            (1, date(2024, 1, 1), 1600, None, 1100, 5 / 11, 1),
            (1, date(2024, 4, 1), 4196, 1600, 500, 7.392, 1),
            (2, date(2024, 1, 1), 700, 999.5, None, None, 2),
            (2, date(2024, 4, 1), 1799.5, 700, None, None, 2),
        ],
    ),
    (
        reports.store_rolling_revenue,
        "store_id = 2 AND order_date < '2024-05-01'",
        [
            (2, date(2023, 12, 31), 999.5, 999.5, 999.5),
            (2, date(2024, 1, 10), 500, 1499.5, 500),
            (2, date(2024, 3, 31), 200, 200, 700),
            (2, date(2024, 4, 1), 1000, 1200, 1700),
        ],
    ),
    (
        reports.top_products_by_category,
        "year = 2024",
        [
            (2024, "Kids", 1, 3, 800, 8, 5),
            (2024, "Mountain", 1, 2, 1499.5, 4, 4),
            (2024, "Road", 1, 1, 5996, 6, 4),
        ],
    ),
    (
        reports.brand_share_by_category,
        "category_name = 'Road'",
        [
            (2023, "Road", "Alder", 1999.5, 1.0, None),
            (2024, "Road", "Alder", 5996, 1.0, 1.0),
        ],
    ),
    (
        reports.price_realization,
        "quarter_start = '2024-04-01'",
        [
            ("Kids", date(2024, 4, 1), 0, 600, 100, 0, 500, 5 / 6),
            ("Mountain", date(2024, 4, 1), 1, 500, 0, 0.5, 499.5, 0.999),
            ("Road", date(2024, 4, 1), 0, 5000, 0, 4, 4996, 0.9992),
        ],
    ),
    (
        customers.rfm_segment_summary,
        "customers > 1",
        [
            ("Could be lost", 2, 3.5, 2.0, 2200, 2200 / TOTAL),
            ("Lost", 3, 35 / 3, 1.0, 1599.5, 1599.5 / TOTAL),
        ],
    ),
    (
        customers.cohort_retention,
        "cohort_month = '2023-01-01'",
        [
            (date(2023, 1, 1), 0, 2, 2, 1.0, 1100, 1100),
            (date(2023, 1, 1), 15, 1, 2, 0.5, 1000, 2100),
            (date(2023, 1, 1), 17, 1, 2, 0.5, 2000, 4100),
        ],
    ),
    (
        customers.purchase_gaps,
        "customer_id != 8",
        [
            (6, 2, 50.0, 50, 93, True),
            (7, 2, 81.0, 81, 62, False),
            (9, 3, 251.5, 442, 0, False),
        ],
    ),
    (
        customers.customer_revenue_concentration,
        "position IN (1, 2, 9)",
        [
            (9, 4000, 1, 4000, 4000 / TOTAL),
            (1, 2595.5, 2, 6595.5, 6595.5 / TOTAL),
            (2, 100, 9, TOTAL, 1.0),
        ],
    ),
]


def write_corner_shop_with_rows(folder, **extra_rows: list[tuple]) -> str:
    extracts = shops.corner_shop()
    return shops.write_extracts(
        folder,
        {name: rows + extra_rows.get(name, []) for name, rows in extracts.items()},
    )


@pytest.mark.parametrize(
    "job, condition, expected", CASES, ids=[job.__name__ for job, _, _ in CASES]
)
def test_report(spark, corner_shop, job, condition, expected):
    assert_same_rows(job(spark, corner_shop).filter(condition).collect(), expected)


def test_duplicate_customer_is_flagged_by_audits_and_counted_once_in_rfm(
    spark, tmp_path
):
    data_dir = write_corner_shop_with_rows(
        tmp_path, sales_customers=[shops.corner_shop()["sales_customers"][8]]
    )
    assert collect_rows(audits.repeated_key_audit(spark, data_dir)) == [
        ("sales_customers", 9, 2, 1, 8)
    ]
    reconciliation_df = audits.revenue_reconciliation(spark, data_dir)
    assert collect_rows(reconciliation_df) == [
        (date(2024, 12, 1), 22, 13945, 3050, 4000, 22, 14895)
    ]
    rfm_df = customers.rfm_by_person(spark, data_dir).filter("group_id = 9")
    assert collect_rows(rfm_df.select("frequency", "monetary")) == [(3, 4000)]


def test_deduplication_preserves_sales_when_duplicates_have_orphaned_foreign_keys(
    spark, corner_shop, tmp_path
):
    data_dir = write_corner_shop_with_rows(
        tmp_path,
        sales_orders=[(7, 6, date(2024, 1, 10), 99, datetime(2025, 1, 1))],
        production_products=[(2, "A rival row", 99, 2, 2023, Decimal(1))],
        sales_stores=[(1, "North again", None, None)],
    )
    assert collect_rows(
        audits.deduplicated_sales_fact(spark, data_dir)
    ) == collect_rows(warehouse.sales_fact(spark, corner_shop))


def test_reports_churned_high_value_customer_and_unsold_product(spark, tmp_path):
    data_dir = write_corner_shop_with_rows(
        tmp_path,
        sales_customers=[shops.corner_shop()["sales_customers"][2]] * 2,
        production_products=[(5, "K2", 1, 3, 2024, Decimal(90))],
    )
    assert collect_rows(customers.win_back_list(spark, data_dir)) == [
        (3, "Lost", 4500, date(2023, 6, 30), "Mountain")
    ]
    assert collect_rows(reports.unsold_products(spark, data_dir)) == [(5, None, 0)]


def test_revenue_bridge_separates_volume_mix_price_and_assortment_changes(
    spark, tmp_path
):
    # Order 3 is from 2023 and order 6 from 2024. Products 3 and 5 sell in both years, 6 only in 2023, 7 only in 2024.
    lines = [(3, 5, 3, 10), (6, 5, 4, 20), (3, 6, 1, 7), (6, 7, 1, 9)]
    recorded_at = datetime(2024, 12, 1)
    data_dir = write_corner_shop_with_rows(
        tmp_path,
        production_products=[
            (product_id, "K", 1, 3, 2024, None) for product_id in (5, 6, 7)
        ],
        sales_order_items=[
            (order, 9, *item, Decimal(price), Decimal(0), recorded_at)
            for order, *item, price in lines
        ],
    )
    expected = [(2024, "Kids", 137, 889, 7, 9, 3.0, 840 / 130 / 3, 880 / 840)]
    assert_same_rows(
        reports.revenue_bridge(spark, data_dir)
        .filter("category_name = 'Kids'")
        .collect(),
        expected,
    )


def test_rule_significance_metrics(spark):
    counts_df = spark.sql(
        "SELECT 4 AS freq, 5 AS antecedent_freq, 5 AS consequent_freq, 10 AS baskets"
    )
    metrics_df = with_significance(counts_df).select(
        "leverage", "conviction", "chi_square"
    )
    assert_same_rows(metrics_df.collect(), [(0.15, 2.5, 3.6)])
