"""Materialized intermediate results that survive executor loss and track their size."""

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from functools import cached_property
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from tillhouse.session import new_scratch_path
from tillhouse.sources import files

# Lookup tables hold IDs, counts and short itemsets, so this many rows take a few tens of megabytes.
BROADCAST_ROWS = 300_000

# Maximum on-disk size to broadcast, which excludes checkpoints with few but wide rows.
BROADCAST_STORED_BYTES = 16 * 2**20

_temporary_checkpoints: ContextVar[list[str]] = ContextVar("short_lived_checkpoints")


def fits_broadcast(row_count: int) -> bool:
    return row_count <= BROADCAST_ROWS


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to ``df`` if ``row_count``, an upper bound on its size, is within the broadcast limit."""
    return broadcast(df) if fits_broadcast(row_count) else df


def observe_row_count(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, Observation]:
    """Observe ``row_count`` and ``metrics`` during the next action on ``df``, avoiding a second pass."""
    observation = Observation()
    aggregates = [
        expr.alias(name)
        for name, expr in {"row_count": F.count("*"), **metrics}.items()
    ]
    return df.observe(observation, *aggregates), observation


@dataclass(frozen=True)
class Checkpoint:
    rows: DataFrame
    metrics: dict[str, Any]
    path: str

    @property
    def count(self) -> int:
        return self.metrics["row_count"]

    @cached_property
    def is_small(self) -> bool:
        spark = self.rows.sparkSession
        return (
            fits_broadcast(self.count)
            and files.size_in_bytes(spark, self.path) <= BROADCAST_STORED_BYTES
        )

    def lookup(self, derived_df: DataFrame | None = None) -> DataFrame:
        """Return ``rows``, or a ``derived_df`` that is no larger, with a broadcast hint if the checkpoint is small."""
        df = self.rows if derived_df is None else derived_df
        return broadcast(df) if self.is_small else df


def checkpoint(df: DataFrame, **metrics: Column) -> Checkpoint:
    """Write ``df`` to shared storage, collecting its row count and aggregate ``metrics`` during the write.

    The data is written as Parquet because ``DataFrame.checkpoint`` propagates the plan's size estimate,
    and in iterative joins those estimates grow until query planning stalls. A Parquet table reports its
    actual size and also supports column pruning.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "checkpoint")
    _temporary_checkpoints.get([]).append(path)
    observed_df, observation = observe_row_count(df, **metrics)
    observed_df.write.parquet(path)
    return Checkpoint(spark.read.schema(df.schema).parquet(path), observation.get, path)


@contextmanager
def short_lived_checkpoints(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the checkpoints this thread created in the block, as streaming micro-batches require."""
    paths: list[str] = []
    token = _temporary_checkpoints.set(paths)
    try:
        yield
    finally:
        _temporary_checkpoints.reset(token)
        for path in paths:
            files.delete_scratch_folder(spark, path)
