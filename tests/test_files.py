"""Tests for CSV I/O, table folders and batch tables."""

import csv
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, spark_partition_id

from tests.shops import EDGE_CASE_TEXTS
from tests.support import collect_rows
from tillhouse.operators.checkpoints import checkpoint
from tillhouse.session import session_settings
from tillhouse.sources import files
from tillhouse.sources.batches import AppendTable, KeyedTable
from tillhouse.sources.csv_files import CsvFolder, infer_csv, read_csv_text
from tillhouse.sources.retail import conform_to_schema
from tillhouse.sources.tables import TableFolder


def test_csv_round_trip_is_lossless_and_stdlib_compatible(spark, tmp_path):
    timestamp = datetime(2024, 3, 31, 2, 30, 0, 123456)
    rows = [
        (text, n, Decimal("-1.50"), date(1900, 1, 1), timestamp, text)
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    schema = "first string, n int, price decimal(12,2), day date, at timestamp_ntz, last string"
    df = spark.createDataFrame([*rows, (None,) * 6], schema)
    folder = CsvFolder(spark, str(tmp_path / "not" / "there" / "yet"))
    assert folder.replace_all({"texts": df}) == {"texts": len(rows) + 1}
    assert collect_rows(folder.read("texts", df.schema)) == collect_rows(df)

    parsed = {}
    for part_file in tmp_path.rglob("part-*.csv"):
        with part_file.open(newline="", encoding="utf-8") as file:
            parsed.update(
                {
                    record["n"]: record["last"]
                    for record in csv.DictReader(file, strict=True)
                }
            )
    assert parsed == {
        "": "",
        **{str(n): text or "" for n, text in enumerate(EDGE_CASE_TEXTS)},
    }


def test_csv_preserves_nul_character_adjacent_to_quote(spark, tmp_path):
    df = spark.createDataFrame(
        enumerate(['\0"x', '"\0', "\0", '\0""\0,']), "n int, text string"
    )
    folder = CsvFolder(spark, str(tmp_path))
    folder.replace_all({"texts": df})
    assert collect_rows(folder.read("texts", df.schema)) == collect_rows(df)


def test_infer_csv_preserves_integers_exceeding_decimal_precision(spark, tmp_path):
    ids = [f"{10**38 + n}" for n in (1, 2)]
    (tmp_path / "ids.csv").write_text("\n".join(["id", *ids]))
    table = infer_csv(spark, str(tmp_path / "ids.csv"))
    assert (
        collect_rows(table.rows) == list(zip(ids))
        and table.columns[0].kind == "integer"
    )


@pytest.mark.parametrize(
    "last_note, is_split", [('a "b", c', True), ("two\nlines", False)]
)
def test_csv_is_split_into_partitions_unless_multiline(
    spark, tmp_path, last_note, is_split
):
    rows = [(f"{n:04}", '29", wheel') for n in range(2000)] + [("last", last_note)]
    with (tmp_path / "table.csv").open("w", newline="") as file:
        csv.writer(file).writerows([("id", "note"), *rows])
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "8k"}):
        actual = (
            read_csv_text(spark, str(tmp_path / "table.csv"))
            .withColumn("task", spark_partition_id())
            .collect()
        )
    assert sorted(row[:2] for row in actual) == rows
    assert (len({row.task for row in actual}) > 1) == is_split


def test_load_all_includes_paths_spark_treats_as_hidden(spark, tmp_path):
    (tmp_path / "_b.csv").write_text('id,note\n1,"two\nlines"\n')
    (tmp_path / ".c.csv").write_text("id\n1\n2\n")
    folder = CsvFolder(spark, str(tmp_path))
    folder.replace_all({"_parts": spark.range(3)})
    assert {name: table.row_count for name, table in folder.load_all().items()} == {
        "_b": 1,
        ".c": 2,
        "_parts": 3,
    }


def test_failed_write_leaves_existing_table_readable(spark, tmp_path):
    folder = TableFolder(spark, str(tmp_path))
    folder.replace("numbers", spark.range(3))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        folder.replace("numbers", spark.range(100).selectExpr("id div (id - 99) AS id"))
    assert collect_rows(folder.read("numbers")) == [(0,), (1,), (2,)]
    folder.replace("numbers", folder.read("numbers").filter("id > 1"))
    assert collect_rows(folder.read("numbers")) == [(2,)] and folder.names() == [
        "numbers"
    ]


def test_interrupted_replace_blocks_reads_and_is_recoverable(
    spark, tmp_path, monkeypatch
):
    folder = TableFolder(spark, str(tmp_path))
    original_move = files.move
    completed_moves = []

    def fail_after_first_move(*args):
        if completed_moves:
            raise OSError("interrupted for the test")
        completed_moves.append(original_move(*args))

    folder.replace("numbers", spark.range(3))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(files, "move", fail_after_first_move)
        folder.replace("numbers", spark.range(10, 14, 1, 4))
    with pytest.raises(RuntimeError, match="half replaced"):
        folder.read("numbers")
    folder.finish_replacing("numbers")
    assert collect_rows(folder.read("numbers")) == list(zip(range(10, 14)))


def test_single_column_csv_preserves_null_rows(spark, tmp_path):
    folder = CsvFolder(spark, str(tmp_path))
    df = spark.createDataFrame([(1,), (None,)], "n int")
    folder.replace_all({"numbers": df})
    assert collect_rows(folder.read("numbers", df.schema)) == [(None,), (1,)]


def test_csv_export_overwrites_previous_output(spark, tmp_path):
    folder = CsvFolder(spark, str(tmp_path))
    folder.replace_all({"numbers": spark.range(100)})
    folder.replace_all({"numbers": spark.range(2)})
    assert collect_rows(folder.read("numbers")) == [(0,), (1,)]


def test_schema_inference_requires_every_value_to_fully_match_type(spark, tmp_path):
    cases = {
        "whole": (["1", str(-(2**63)), ""], "integer", "bigint"),
        "very.long": (["1" * 25, "2", "3"], "integer", "decimal(25,0)"),
        "price": (["1", "10.50", ".125"], "number", "decimal(5,3)"),
        "scientific": (["1", "1.5", "2e10"], "number", "double"),
        "day": (["2024-02-29", "", "1900-01-01"], "date", "date"),
        "moment": (
            ["2024-01-01", "2024-01-01 10:00", "2024-01-01T10:00:00.000001"],
            "timestamp",
            "timestamp_ntz",
        ),
        "instant": (
            ["2024-01-01T10:00:00Z", "2024-01-01T10:00:00+02:00", ""],
            "timestamp",
            "timestamp",
        ),
        "no such day": (["2023-02-29", "2023-02-28", ""], "text", "string"),
        "mixed": (["2024", "2024-01-01", ""], "text", "string"),
        "suffixed": (["1", "1d", "2"], "text", "string"),
        "padded": (["1", " 2", "3"], "text", "string"),
        "words": (["1", "NA", "null"], "text", "string"),
        "nothing": (["", "", ""], "text", "string"),
    }
    with (tmp_path / "table.csv").open("w", newline="") as file:
        csv.writer(file).writerows(
            [cases, *zip(*(values for values, _, _ in cases.values()))]
        )
    table = infer_csv(spark, str(tmp_path / "table.csv"))
    assert [(column.kind, column.missing_count) for column in table.columns] == [
        (kind, values.count("")) for values, kind, _ in cases.values()
    ]
    assert table.rows.dtypes == [
        (name, data_type) for name, (_, _, data_type) in cases.items()
    ]
    assert len(table.rows.collect()) == table.row_count == 3


def test_load_all_registers_csv_tables_as_views(spark, tmp_path):
    (tmp_path / "q1 [draft].csv").write_text('id,note\n1,"two\nlines"\n')
    (tmp_path / "header only.csv").write_text("id,note\n")
    (tmp_path / "notes.txt").write_text("not a table")
    folder = CsvFolder(spark, str(tmp_path))
    folder.replace_all({"parts": spark.range(20)})
    tables = folder.load_all()
    assert {name: table.row_count for name, table in tables.items()} == {
        "header only": 0,
        "parts": 20,
        "q1 [draft]": 1,
    }
    assert collect_rows(spark.table("`q1 [draft]`")) == [(1, "two\nlines")]


def test_infer_csv_rejects_mismatched_headers(spark, tmp_path):
    (tmp_path / "one.csv").write_text("a,b\n1,2\n")
    (tmp_path / "two.csv").write_text("b,a\n2,1\n")
    with pytest.raises(Exception, match="header does not conform"):
        infer_csv(spark, str(tmp_path))


@pytest.mark.parametrize("name", ["../outside", "a/b", "a\\b"])
def test_rejects_table_names_with_path_separators(spark, tmp_path, name):
    with pytest.raises(ValueError):
        TableFolder(spark, str(tmp_path)).replace(name, spark.range(1))


def test_partition_overwrite_preserves_unlisted_and_clears_empty_partitions(
    spark, tmp_path
):
    folder = TableFolder(spark, str(tmp_path))
    schema = "value string, part int"
    folder.store_partitions(
        "t",
        spark.createDataFrame([("old", n) for n in (1, 2, 3)], schema),
        "part",
        [1, 2, 3],
    )
    folder.store_partitions(
        "t", spark.createDataFrame([("new", 2)], schema), "part", [2, 3]
    )
    assert collect_rows(folder.read("t", schema)) == [("new", 2), ("old", 1)]


def test_published_tables_are_queryable_by_name_and_reflect_overwrites(spark, tmp_path):
    folder = TableFolder(spark, str(tmp_path))
    for row_count in (3, 5):
        folder.replace("numbers", spark.range(row_count))
        folder.publish("olap")
        assert collect_rows(spark.sql("SELECT count(*) FROM olap.numbers")) == [
            (row_count,)
        ]


def test_conform_to_schema_casts_types_and_reports_missing_columns(spark):
    schema = (
        "ORDER_ID int, customer_id int, order_date string, store_id int, status string"
    )
    staged_df = spark.createDataFrame([(1, 2, "2024-05-31", 3, "x")], schema)
    assert collect_rows(conform_to_schema("sales_orders", staged_df)) == [
        (1, 2, date(2024, 5, 31), 3, None)
    ]
    with pytest.raises(ValueError, match="store_id"):
        conform_to_schema("sales_orders", staged_df.drop("store_id"))


def test_batch_append_is_atomic_and_idempotent(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "id bigint")
    table.append(0, spark.range(2))
    spark.range(50, 60).write.parquet(str(tmp_path / "batch=1"))
    assert collect_rows(table.read()) == [(0,), (1,)]
    table.append(1, spark.range(2, 3))
    table.append(1, spark.range(70, 80))
    assert collect_rows(table.read()) == [(0,), (1,), (2,)]
    table.append(5, spark.range(0))
    with pytest.raises(ValueError, match="cannot follow"):
        table.append(3, spark.range(1))


def test_keyed_table_merge_is_consistent_across_snapshots(spark, tmp_path):
    schema = "name string, total bigint"
    table = KeyedTable(spark, str(tmp_path), schema, ["name"], max_changes=2)
    for batch_id in [0, 1, 2, 2, 3, 4, 1]:
        batch_df = spark.createDataFrame(
            [(None, 1), (f"key {batch_id % 3}", batch_id)], schema
        )
        table.merge(batch_id, batch_df, total=F.sum("total"))
    assert list(table.batches().values()) == [
        "snapshot",
        "changes",
        "changes",
        "snapshot",
        "changes",
    ]
    assert collect_rows(table.read()) == [
        (None, 5),
        ("key 0", 3),
        ("key 1", 5),
        ("key 2", 2),
    ]
    assert collect_rows(table.read(before=2)) == [(None, 2), ("key 0", 0), ("key 1", 1)]


def test_small_batches_avoid_full_scan_and_rewrite_of_keyed_table(
    spark, scattered, tmp_path, capsys
):
    table = KeyedTable(
        spark, str(tmp_path), "id bigint, total bigint", ["id"], max_changes=2
    )
    table.upsert(0, spark.range(8000).selectExpr("id * 37 % 8000 AS id", "1L AS total"))
    for batch in range(1, 6):
        table.merge(
            batch,
            spark.range(7990 + batch, 7993 + batch).withColumn("total", lit(1)),
            total=F.sum("total"),
        )
    assert list(table.batches().values()) == [
        "snapshot",
        "changes",
        "changes",
        "all_changes",
        "changes",
        "all_changes",
    ]
    assert tuple(table.read().agg(count("*"), F.sum("total")).first()) == (8000, 8015)

    matched_df = table.matching(checkpoint(spark.range(7990, 7994)), before=6)
    assert collect_rows(matched_df) == [(7990, 1), (7991, 2), (7992, 3), (7993, 4)]
    matched_df.explain()
    assert (
        "GreaterThanOrEqual(id,7990), LessThanOrEqual(id,7993)"
        in capsys.readouterr().out
    )
    files_df = (
        spark.read.parquet(str(tmp_path / "batch=0"))
        .groupBy("_metadata.file_name")
        .agg(F.max("id") >= 7990)
    )
    assert sorted(may_match for _, may_match in files_df.collect()) == [False] * 7 + [
        True
    ]
