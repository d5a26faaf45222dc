"""Streaming readers for source extracts, and base classes for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillhouse.operators.checkpoints import short_lived_checkpoints
from tillhouse.operators.joins import prefilter_by_keys
from tillhouse.sources import files
from tillhouse.sources.retail import SCHEMAS
from tillhouse.sources.tables import SUFFIX, TableFolder
from tillhouse.warehouse import folded, star


def read_stream(
    folder: TableFolder, name: str, bytes_per_batch: int = 64 * 2**30
) -> DataFrame:
    """Read a source table as a file stream with its declared schema. A backlog is split into micro-batches."""
    # The file source accepts a folder or a glob, but not a single file. A glob matches both table layouts.
    pattern = (
        f"{files.escape_glob(folder.location(name)).removesuffix(SUFFIX)}{{{SUFFIX}}}"
    )
    return (
        folder.spark.readStream.schema(SCHEMAS[name])
        .option("maxBytesPerTrigger", bytes_per_batch)
        .parquet(pattern)
    )


def foreach_batch_writer(
    stream: DataFrame, process_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Return a writer that calls ``process_batch`` on each micro-batch, then releases its intermediate checkpoints."""

    def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_checkpoints(batch_df.sparkSession):
            process_batch(batch_df, batch_id)

    return stream.writeStream.foreachBatch(process_with_cleanup)


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint under ``path`` and resumes from there on restart."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    @abstractmethod
    def _writer(self) -> DataStreamWriter:
        """Return the stream writer with its sink configured."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result for all data processed so far."""

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start the query with the given Spark trigger, such as ``processingTime="10 minutes"``."""
        return (
            self._writer()
            .option("checkpointLocation", self._folder("_progress"))
            .trigger(**trigger)
            .start()
        )

    def catch_up(self) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self.start(availableNow=True).awaitTermination()
        return self.read()

    def _folder(self, name: str) -> str:
        return files.child(self.path, name)


class SalesStreamJob(StreamJob):
    """A job that derives sales by joining streaming order lines to complete, static orders and dimensions.

    A plain stream-static join would rejoin every order to its customer in each micro-batch. Joining inside
    ``foreachBatch`` allows the orders to be prefiltered to the order IDs in the batch.
    """

    def __init__(
        self,
        order_items: DataFrame,
        orders: DataFrame,
        dims: star.Dimensions,
        path: str,
    ):
        super().__init__(order_items.sparkSession, path)
        self._order_items = order_items
        self._orders = orders
        self._dims = dims

    @abstractmethod
    def apply(self, sales: DataFrame, batch_id: int) -> None:
        """Process a micro-batch of sales. Must be idempotent, since a batch may be replayed after a failure."""

    def _writer(self) -> DataStreamWriter:
        return foreach_batch_writer(self._order_items, self._apply_lines)

    def _apply_lines(self, lines: DataFrame, batch_id: int) -> None:
        self.apply(
            self._sales(prefilter_by_keys(self._orders, lines, ["order_id"]), lines),
            batch_id,
        )

    def _sales(self, orders: DataFrame, lines: DataFrame) -> DataFrame:
        return folded.sales(orders, lines, self._dims)
