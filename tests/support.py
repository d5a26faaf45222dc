"""Helpers for comparing results."""

import math
import os
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pytest
from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources import files
from tillhouse.sources.retail import SCHEMAS

# Maps DuckDB type names to Spark type names where they differ.
SPARK_TYPES = {"integer": "int", "varchar": "string", "timestamp": "timestamp_ntz"}


def sample_folder(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each source table in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        source = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{source}')")
    return connection


def fetch(data_dir: str, query: str) -> list[tuple]:
    with connect(data_dir) as connection:
        return connection.sql(query).fetchall()


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect the DataFrame as a sorted list of tuples."""
    return _sorted_rows(df.collect())


def assert_same_rows(actual: Iterable, expected: Iterable) -> None:
    """Assert that the rows match, including duplicates, in any order. Floats are compared with a small tolerance."""
    actual = _sorted_rows(actual)
    expected = _sorted_rows(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_same_value, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that ``df`` has the same column names, types and rows as the DuckDB query result."""
    with connect(data_dir) as connection:
        result = connection.sql(query)
        expected_dtypes = [
            (name, _spark_type(str(dtype)))
            for name, dtype in zip(result.columns, result.types)
        ]
        expected = result.fetchall()
    assert df.dtypes == expected_dtypes, f"{df.dtypes} != {expected_dtypes}"
    assert_same_rows(df.collect(), expected)


@contextmanager
def interrupted_before(marker: str) -> Iterator[None]:
    """Inject a failure between writing a batch's rows and its ``marker`` file, and assert that the block raises."""
    create_text = files.create_text

    def create_text_or_fail(spark: SparkSession, path: str, text: str) -> None:
        if marker in path:
            raise OSError("interrupted for the test")
        create_text(spark, path, text)

    with patch.object(files, "create_text", create_text_or_fail), pytest.raises(
        Exception, match="interrupted for the test"
    ):
        yield


def solve_page_rank(
    edges: list[tuple[int, int, float]], damping: float = 0.85
) -> dict[int, float]:
    """Compute exact PageRank scores by solving the linear system directly."""
    index = {
        vertex: n
        for n, vertex in enumerate({vertex for edge in edges for vertex in edge[:2]})
    }
    weights = np.zeros((len(index), len(index)))
    for src, dst, weight in edges:
        weights[index[src], index[dst]] += weight
    weights[weights.sum(axis=1) == 0] = 1
    transitions = damping * (weights / weights.sum(axis=1, keepdims=True)).T
    scores = np.linalg.solve(
        np.eye(len(index)) - transitions,
        np.full(len(index), (1 - damping) / len(index)),
    )
    return dict(zip(index, scores))


def _spark_type(duckdb_type: str) -> str:
    if duckdb_type.endswith("[]"):
        return f"array<{_spark_type(duckdb_type[:-2])}>"
    return SPARK_TYPES.get(duckdb_type.lower(), duckdb_type.lower())


def _sorted_rows(rows: Iterable) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        return [
            (0,) if value is None or isinstance(value, float) else (1, value)
            for value in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def _same_value(got, wanted) -> bool:
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
