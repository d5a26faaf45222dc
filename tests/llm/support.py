"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Column names that the operators use internally.
CLASHING_NAMES = (
    *(
        "key",
        "row",
        "digest",
        "score",
        "scored",
        "size",
        "count",
        "copies",
        "start",
        "end",
        "spans",
        "words",
    ),
    *(
        "host",
        "path",
        "rule",
        "verdict",
        "fingerprint",
        "component_id",
        "id",
        "kind",
        "toxic",
        "item_id",
        "a.b",
    ),
)


def table(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Build a DataFrame from ``rows``, adding extra columns to expose column name collisions in operators."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    extra_columns = (
        lit("extra").alias(name)
        for name in CLASHING_NAMES
        if name not in arrow_schema.names
    )
    return spark.createDataFrame(arrow_table, StructType.fromDDL(schema)).select(
        "*", *extra_columns
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return table(spark, rows, "doc_id long, text string")


def random_text(seed: int | str, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("aeiouélmnrstß", k=rng.randint(2, 8)))
        for _ in range(n_words)
    )


def edge_case_rows(
    first_id: int, long_words: int = 60_000
) -> list[tuple[int | None, str | None]]:
    """Return rows with null, empty, blank and very long texts, plus a duplicate row, a duplicate id and a null id."""
    texts = [
        None,
        "",
        " \t\n",
        "\U0001f600 \0 word",
        random_text("long", long_words),
        "a" * 200_000,
        random_text("twice", 40),
    ]
    rows = list(enumerate(texts, first_id))
    return [
        *rows,
        rows[-1],
        (rows[-1][0], random_text("same id", 40)),
        (None, random_text("no id", 40)),
    ]


def read_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(
                Path(data_dir, f"{table_name}.parquet"), columns=list(columns)
            )
            .to_pydict()
            .values()
        )
    )


def sorted_rows(rows: Iterable[Sequence]) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def reference_components(n_nodes: int, edges: Iterable[tuple[int, int]]) -> list[int]:
    """Return the smallest node index in each node's connected component, using union-find."""
    parents = list(range(n_nodes))

    def find_root(node: int) -> int:
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return list(map(find_root, range(n_nodes)))
