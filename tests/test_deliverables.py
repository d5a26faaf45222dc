"""Tests for the CLI and for the side-output tables that jobs write in addition to their returned result."""

from collections import Counter

from tests.support import assert_same_rows, fetch, collect_rows
from tillhouse import cli
from tillhouse.plans import baskets, baskets_sql, reports, warehouse
from tillhouse.plans.shared_sql import SALES
from tillhouse.sources.tables import TableFolder


def test_dashboard_extracts_reconcile_with_fact_table_despite_duplicate_keys(
    spark, messy_shop, tmp_path
):
    manifest = reports.business_dashboard_extracts(
        spark, messy_shop, str(tmp_path)
    ).collect()
    tables = TableFolder(spark, str(tmp_path)).read_all()
    assert {row.extract_name: (row.columns, row.row_count) for row in manifest} == {
        name: (df.columns, df.count()) for name, df in tables.items()
    }
    assert {(row.revenue,) for row in manifest} == set(
        fetch(messy_shop, f"WITH {SALES} SELECT sum(amount) FROM sales")
    )
    dimensions = ("category_brand_months", "brand_name", "brand_name"), (
        "state_years",
        "state",
        "customer_state",
    )
    for name, extract_col, sales_col in dimensions:
        query = f"WITH {SALES} SELECT {sales_col}, sum(amount), sum(quantity) FROM sales GROUP BY ALL"
        assert_same_rows(
            tables[name].groupBy(extract_col).sum("revenue", "units").collect(),
            fetch(messy_shop, query),
        )


def test_quarantined_lines_match_validation_counts(spark, messy_shop, tmp_path):
    report = (
        baskets.basket_upload_validation(spark, messy_shop, str(tmp_path))
        .filter("accepted")
        .collect()
    )
    quarantined = (
        TableFolder(spark, str(tmp_path)).read("quarantined_upload_lines").collect()
    )
    assert Counter((line.upload_id, line.reason) for line in quarantined) == Counter(
        {
            (row.upload_id, reason): row[f"{reason}_lines"]
            for row in report
            for reason in ("malformed", "keyless")
        }
    )


def test_basket_analysis_reports_missing_columns_and_writes_rule_graph(
    spark, messy_shop, tmp_path
):
    rules = baskets.basket_analysis(spark, messy_shop, str(tmp_path))
    tables = TableFolder(spark, str(tmp_path)).read_all()
    required = ["order_id", "category_name"]
    assert collect_rows(tables["rejected_uploads"]) == [
        (3, ["order_id"]),
        (4, required),
        (5, required),
        (6, required),
    ]
    edges = collect_rows(tables["rule_edges"])
    assert len(edges) == rules.filter("is_strong").count() > 0
    assert collect_rows(tables["rule_vertices"]) == sorted(
        {(label,) for edge in edges for label in edge[:2]}
    )
    assert tables["frequent_itemsets"].filter("support < 0.2").isEmpty()


def test_stored_matrix_and_vocabulary_match_one_hot_encoding(
    spark, messy_shop, tmp_path
):
    one_hot_df = baskets.basket_one_hot(spark, messy_shop, str(tmp_path))
    tables = TableFolder(spark, str(tmp_path)).read_all()
    assert collect_rows(tables["basket_matrix"]) == [
        (order, *values) for order, values in collect_rows(one_hot_df)
    ]
    names = sorted(
        {name for _, items in fetch(messy_shop, baskets_sql.BASKETS) for name in items}
    )
    assert collect_rows(tables["basket_vocabulary"]) == list(enumerate(names, 1))


def test_cli_mines_csv_exported_by_refresh(spark, corner_shop, tmp_path, capsys):
    cli.main(
        [
            "refresh",
            corner_shop,
            *(str(tmp_path / name) for name in ("staging", "warehouse", "export")),
        ]
    )
    assert "10895.000000" in capsys.readouterr().out
    cli.main(
        [
            "mine_csv",
            str(tmp_path / "export" / "sales_fact.csv"),
            "--min-support",
            "0.05",
        ]
    )
    assert (
        "Mountain → Kids (Support: 0.07, Confidence: 0.20, Lift: 0.50)"
        in capsys.readouterr().out
    )


def test_cli_forwards_options_and_saves_full_result(spark, corner_shop, tmp_path):
    cli.main(
        [
            "sales_fact",
            corner_shop,
            "--discount-unit",
            "fraction",
            "--save",
            str(tmp_path / "fact"),
        ]
    )
    expected = warehouse.sales_fact(spark, corner_shop, discount_unit="fraction")
    assert collect_rows(spark.read.parquet(str(tmp_path / "fact"))) == collect_rows(
        expected
    )
    cli.main(
        [
            "sales_fact_incremental",
            corner_shop,
            "--save",
            str(tmp_path / "loads"),
            "--cutoffs",
            "2030-01-01",
        ]
    )
    assert {
        row.load_no for row in spark.read.parquet(str(tmp_path / "loads")).collect()
    } == {1}
