"""Helpers for running Python on executors: distributing this library and processing Arrow batches."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

import tillhouse
from tillhouse.session import new_scratch_path
from tillhouse.sources import files

ARCHIVE_NAME = "tillhouse-workers.zip"


def ship_library(spark: SparkSession) -> None:
    """Ship this library to executors, once per application, so they can import it without installing it."""
    package_dir = Path(tillhouse.__file__).parent
    if not package_dir.is_dir() or any(
        path.endswith(ARCHIVE_NAME) for path in spark.sparkContext.listFiles
    ):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = files.child(new_scratch_path(spark, "library"), ARCHIVE_NAME)
    files.create_file(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)


def map_text(
    spark: SparkSession, func: Callable[[str], Any], result_type: str, text: Column
) -> Column:
    """Apply ``func`` to ``text`` in a batched Arrow UDF, decoding one value at a time. Values must not be null."""
    ship_library(spark)
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def apply(texts: pa.Array) -> pa.Array:
        return pa.array([func(value.as_py()) for value in texts], arrow_type)

    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for every filter on its result.
    return arrow_udf(apply, result_type).asNondeterministic()(text)


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all ``columns``."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_start)


def concat_ranges(lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(n)`` for each n in ``lengths``: [2, 3] gives [0, 1, 0, 1, 2]."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def slices_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into consecutive slices, each exceeding ``limit`` by less than the size of its last row."""
    starts = find_run_starts(
        (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
    ).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def to_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings, and their start offsets followed by the final end offset."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def from_bytes_and_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets; the inverse of ``to_bytes_and_offsets``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch a partition sorted by ``keys`` so that no group spans two batches.

    This allows many small groups to be processed per call, whereas ``applyInArrow`` makes a round trip for each.
    """
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        last_group_start = find_run_starts(*(combined[key].to_numpy() for key in keys))[
            -1
        ]
        if last_group_start:
            yield combined[:last_group_start]
        pending = [combined[last_group_start:]]
    yield from pending


def merge_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Run vectorized union-find, updating ``roots`` in place to the lowest index in each row's component."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
