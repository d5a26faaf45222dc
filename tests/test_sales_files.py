"""Tests for mining association rules from a sales CSV file. The malformed records are synthetic."""

import pytest

from tests.support import collect_rows
from tillhouse.analytics.sales_files import mine_sales_file, preview_one_hot
from tillhouse.operators.rules import select_rule_metrics
from tillhouse.plans import baskets, warehouse
from tillhouse.sources.csv_files import write_csv
from tillhouse.sources.tables import TableFolder

RECORDS = [
    "category_name,order_id,note",
    *(
        '"Bags, Racks",10,',
        "NA,10,",
        "NA,10,",
        '"Bags, Racks",9,',
        "NA,9,",
        ",100,",
        "NA ,11,",
    ),
    *("", "NA,,no order", "NA,12", "NA,12,too,long"),
]


def write_sales_file(folder, records: list[str]) -> str:
    (folder / "sales.csv").write_text(
        "\r\n".join(records), encoding="utf-8-sig", newline=""
    )
    return str(folder / "sales.csv")


@pytest.mark.parametrize("note", ["one line", '"two\nlines"'])
def test_quarantines_bad_records_and_mines_valid_records(spark, tmp_path, note):
    rules = mine_sales_file(
        spark,
        write_sales_file(tmp_path, [*RECORDS, f"NA,9,{note}"]),
        str(tmp_path / "out"),
        0.5,
        0.5,
    )
    assert collect_rows(
        rules.select(
            *select_rule_metrics(rules).columns, "is_strong", "records", "baskets"
        )
    ) == [
        (["Bags, Racks"], ["NA"], 0.5, 1.0, 2.0, True, 11, 4),
        (["NA"], ["Bags, Racks"], 0.5, 1.0, 2.0, True, 11, 4),
    ]
    tables = TableFolder(spark, str(tmp_path / "out")).read_all()
    assert [
        (file, reason, record.strip())
        for file, reason, record in collect_rows(tables["quarantined_records"])
    ] == [
        ("sales.csv", "keyless", "NA,,no order"),
        ("sales.csv", "malformed", "NA,12"),
        ("sales.csv", "malformed", "NA,12,too,long"),
    ]
    categories = ["Bags, Racks", "NA"]
    assert collect_rows(tables["baskets"]) == [
        ("10", categories),
        ("100", []),
        ("11", ["NA "]),
        ("9", categories),
    ]
    assert collect_rows(tables["rule_edges"]) == [
        (*categories, 2.0),
        (*reversed(categories), 2.0),
    ]


def test_unclosed_quote_quarantines_only_affected_record(spark, tmp_path):
    path = write_sales_file(
        tmp_path, ["order_id,category_name", '1,"open', "2,A", '2,in"side', "2,B"]
    )
    assert mine_sales_file(spark, path, str(tmp_path / "out")).count() == 2
    quarantined = TableFolder(spark, str(tmp_path / "out")).read("quarantined_records")
    assert collect_rows(quarantined.select("record")) == [('1,"open',), ('2,in"side',)]


def test_reports_missing_columns_and_accepts_header_only_file(spark, tmp_path):
    with pytest.raises(ValueError, match="lacks the columns order_id$"):
        mine_sales_file(
            spark, write_sales_file(tmp_path, ["Order_ID,category_name", "1,A"])
        )
    with pytest.raises(ValueError, match="lacks the columns order_id, category_name"):
        mine_sales_file(spark, write_sales_file(tmp_path, []))
    assert mine_sales_file(spark, write_sales_file(tmp_path, RECORDS[:1])).isEmpty()


@pytest.mark.parametrize("name", ["A", '"two\nlines"'])
def test_rejects_files_with_mismatched_headers(spark, tmp_path, name):
    (tmp_path / "one.csv").write_text(f"order_id,category_name\n1,{name}\n")
    (tmp_path / "two.csv").write_text("category_name,order_id\nA,1\n")
    with pytest.raises(Exception, match="header does not conform"):
        mine_sales_file(spark, str(tmp_path))


def test_rules_from_csv_export_match_rules_from_fact_table(spark, messy_shop, tmp_path):
    write_csv(
        warehouse.sales_fact(spark, messy_shop).repartition(3),
        str(tmp_path / "fact.csv"),
    )
    csv_rules = select_rule_metrics(mine_sales_file(spark, str(tmp_path / "fact.csv")))
    assert (
        collect_rows(csv_rules)
        == collect_rows(baskets.association_rules(spark, messy_shop))
        != []
    )


def test_one_hot_preview_covers_all_categories_for_lowest_order_ids(spark, tmp_path):
    categories = list(enumerate(["Bags, Racks", "NA", "NA "], 1))
    expected = [
        (order_id, position, name, position < 3)
        for order_id in (9, 10)
        for position, name in categories
    ]
    assert (
        collect_rows(
            preview_one_hot(spark, write_sales_file(tmp_path, RECORDS), limit=2)
        )
        == expected
    )
