"""Input tables and output locations for a job."""

from collections.abc import Sequence
from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.checkpoints import fits_broadcast
from tillhouse.operators.itemsets import collect_baskets, collect_bitmask_items
from tillhouse.session import apply_sales_settings, new_scratch_path
from tillhouse.sources import files
from tillhouse.sources.retail import RetailTables, read_extract
from tillhouse.sources.tables import TableFolder
from tillhouse.streaming.base import read_stream
from tillhouse.warehouse import folded, refresh, star


class Workspace:
    """A job's view of ``data_dir``, which holds either the source extracts or a built warehouse.

    For extracts, the star schema is derived on the fly. For a warehouse, it is read from storage, so jobs
    that need only the star schema avoid joining orders to order lines.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, output_dir: str | None = None
    ):
        self.spark = spark
        self.data = TableFolder(spark, str(data_dir))
        self._output_dir = output_dir
        refresh.require_consistent(self.data)
        self._line_bytes = files.size_in_bytes(
            spark, self.data.location("sales_order_items")
        )
        fact_bytes = files.size_in_bytes(spark, self.data.location("sales_fact"))
        self.is_warehouse = fact_bytes > 0 and self._line_bytes == 0
        apply_sales_settings(spark, input_bytes=self._line_bytes or fact_bytes)

    @cached_property
    def output(self) -> TableFolder:
        return TableFolder(
            self.spark, str(self._output_dir or new_scratch_path(self.spark))
        )

    def output_path(self, name: str) -> str:
        return files.child(self.output.path, name)

    def extract(self, table_name: str) -> DataFrame:
        return read_extract(self.data, table_name)

    def stream(self, table_name: str) -> DataFrame:
        return read_stream(self.data, table_name)

    @cached_property
    def tables(self) -> RetailTables:
        return RetailTables.read(self.data)

    @cached_property
    def dims(self) -> star.Dimensions:
        if self.is_warehouse:
            return star.Dimensions(**self.data.read_all(star.Dimensions._fields))
        return star.dimensions(self.tables)

    @cached_property
    def line_partitions(self) -> int | None:
        """The partition count for joining the source order lines to their orders."""
        return star.line_partitions(
            self.extract("sales_orders"),
            self.extract("sales_order_items"),
            self._line_bytes,
        )

    @cached_property
    def fact(self) -> DataFrame:
        """The sales fact table at order line grain."""
        if self.is_warehouse:
            return self.data.read("sales_fact", star.FACT_SCHEMA)
        return star.sales_fact(
            self.tables.orders,
            self.tables.order_items,
            self.dims,
            partitions=self.line_partitions,
        )

    @cached_property
    def sales(self) -> DataFrame:
        """The sales input for aggregation jobs: the stored fact table for a warehouse, otherwise ``folded.sales``."""
        if self.is_warehouse:
            return self.fact
        dims = self.dims._replace(
            customer_dim=star.customer_dim(self._joined_customers)
        )
        return folded.sales(
            self.tables.orders, self.tables.order_items, dims, self.line_partitions
        )

    @cached_property
    def sales_detail(self) -> DataFrame:
        return folded.sales_detail(
            replace(self.tables, customers=self._joined_customers), self.line_partitions
        )

    @cached_property
    def _joined_customers(self) -> DataFrame:
        """The customers table, with a sort-merge join hint if it is too large to broadcast.

        Spark estimates the size from the ID column alone and would otherwise broadcast millions of rows.
        """
        customers = self.tables.customers
        use_merge_join = (
            self._line_bytes > star.UNCOUNTED_LINE_BYTES
            and not fits_broadcast(customers.count())
        )
        return customers.hint("merge") if use_merge_join else customers

    @cached_property
    def known_categories(self) -> list[str] | None:
        return collect_bitmask_items(
            self.dims.product_dim if self.is_warehouse else self.tables.categories,
            "category_name",
        )

    def baskets(
        self, sales: DataFrame | None = None, by: Sequence[str] = ()
    ) -> DataFrame:
        """Build category baskets from the sales fact, or from a ``sales`` DataFrame derived from it."""
        return collect_baskets(
            self.sales if sales is None else sales,
            by=by,
            known_items=self.known_categories,
        )
