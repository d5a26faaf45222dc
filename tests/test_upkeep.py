"""Tests for warehouse diffs and customer data erasure."""

import gzip
from collections import Counter
from datetime import datetime
from pathlib import Path

from tests import shops
from tests.support import interrupted_before, collect_rows
from tillhouse import cli
from tillhouse.plans.warehouse import warehouse_refresh
from tillhouse.sources.tables import TableFolder
from tillhouse.warehouse.diff import TABLE_KEYS, diff_warehouses, diff_tables


def build_test_warehouse(spark, folder: Path, extracts: shops.Extracts) -> str:
    warehouse_refresh(
        spark, shops.write_extracts(folder / "source", extracts), str(folder)
    )
    return str(folder / "warehouse")


def read_warehouse_tables(spark, folder: str) -> dict[str, list[tuple]]:
    return {
        name: collect_rows(df)
        for name, df in TableFolder(spark, folder).read_all().items()
    }


def test_diff_tables_with_and_without_keys(spark):
    old_df = spark.createDataFrame(
        [(None, "a"), (1, None), (2, None), (3, "gone")], "id int, value string"
    )
    new_df = spark.createDataFrame(
        [(None, "b"), (1, None), (2, "set"), (4, "new")], "id int, value string"
    )
    assert collect_rows(diff_tables(old_df, new_df, ["id"])) == [
        (None, "b", "updated", 1),
        (2, "set", "updated", 1),
        (3, "gone", "deleted", 1),
        (4, "new", "inserted", 1),
    ]
    duplicates_df = spark.createDataFrame([(1, None)] * 3, old_df.schema)
    assert collect_rows(diff_tables(old_df.filter("id < 3"), duplicates_df)) == [
        (1, None, "inserted", 2),
        (2, None, "deleted", 1),
    ]


def test_applying_diff_to_old_warehouse_reproduces_new_warehouse(spark, tmp_path):
    old_extracts = shops.corner_shop()
    del old_extracts["sales_orders"][14]
    old_extracts["sales_stores"].append((3, "Closed", None, None))
    old = build_test_warehouse(spark, tmp_path / "old", old_extracts)
    new = build_test_warehouse(spark, tmp_path / "new", shops.corner_shop())
    report = {
        row[0]: row[1:]
        for row in diff_warehouses(spark, old, new, str(tmp_path / "changes")).collect()
    }
    assert report["sales_fact"] == (16, 18, 2, 0, 0, 16) and report["store_dim"] == (
        3,
        2,
        0,
        0,
        1,
        2,
    )

    before, after, changes = (
        read_warehouse_tables(spark, folder)
        for folder in (old, new, str(tmp_path / "changes"))
    )
    for name, rows in before.items():
        row_counts, key_slice = Counter(rows), slice(len(TABLE_KEYS.get(name, ())))
        for *values, change_type, count in changes[name]:
            if change_type == "updated":
                row_counts.subtract(
                    row for row in rows if list(row[key_slice]) == values[key_slice]
                )
            row_counts[tuple(values)] += -count if change_type == "deleted" else count
        assert row_counts == Counter(after[name])


def test_erasure_recovers_from_interruption_and_is_idempotent(spark, tmp_path):
    early = datetime(2024, 1, 1)
    late = datetime(2024, 2, 1)
    # Only customer 9 is erased: 8 has an upsert newer than its late-arriving delete, and 7's upsert wins a tie.
    edits = [(1, 9, "delete", early, early)] * 2 + [
        (2, 8, "delete", early, late),
        (3, 8, "upsert", late, early),
    ]
    edits += [(4, 7, "delete", early, early), (5, 7, "upsert", early, early)]
    edit_rows = [(*edit[:3], *[None] * 6, *edit[3:]) for edit in edits]
    warehouse = build_test_warehouse(
        spark, tmp_path, {**shops.corner_shop(), "sales_customer_edits": edit_rows}
    )
    folders = str(tmp_path / "source"), warehouse, str(tmp_path / "export")

    expected = read_warehouse_tables(spark, warehouse)
    for name in ("customer_dim", "rfm_factless", "rfm_fact"):
        expected[name] = [row for row in expected[name] if row[0] != 9]
    expected["sales_fact"] = [
        (*row[:2], None if row[2] == 9 else row[2], *row[3:])
        for row in expected["sales_fact"]
    ]

    with interrupted_before("_WRITTEN"):
        cli.erase(spark, *folders)
    assert collect_rows(cli.erase(spark, *folders)) == [
        ("customer_dim", 1, 1, 0, 9, 9, 9),
        ("rfm_fact", 1, 1, 0, 8, 8, 8),
        ("rfm_factless", 1, 3, 0, 11, 8, 11),
        ("sales_fact", 1, 0, 4, 18, 8, 18),
    ]
    with interrupted_before("_MADE_ROOM"):
        cli.erase(spark, *folders)
    assert {row[1:4] for row in cli.erase(spark, *folders).collect()} == {(0, 0, 0)}
    assert read_warehouse_tables(spark, warehouse) == expected
    assert not list(Path(warehouse).glob("*.draft/part-*"))
    assert not any(
        b"9@example.com" in part.read_bytes()
        for part in (tmp_path / "export").rglob("part-*")
    )
