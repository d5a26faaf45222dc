"""Folder-based Parquet table storage for the source extracts, the staging area and the warehouse."""

import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, collect_set, inline, lit, struct
from pyspark.sql.types import ArrayType, StructType

from tillhouse.functions import quote_identifier
from tillhouse.operators.checkpoints import observe_row_count
from tillhouse.session import run_concurrently
from tillhouse.sources import files

SUFFIX = ".parquet"

# Marker files in a table's draft folder. WRITTEN: the draft is complete. MADE_ROOM: the target was truncated.
WRITTEN, MADE_ROOM = "_WRITTEN", "_MADE_ROOM"


def create_report_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Build a small report DataFrame, such as one row per table, from literals so it needs no Python worker."""
    records = array(*(struct(*map(lit, row)) for row in rows))
    return spark.range(0, 1, 1, 1).select(
        inline(records.cast(ArrayType(StructType.fromDDL(schema))))
    )


def build_load_report(spark: SparkSession, row_counts: Mapping[str, int]) -> DataFrame:
    """Return the number of rows written per table as ``table_name`` and ``row_count``."""
    return create_report_df(
        spark, sorted(row_counts.items()), "table_name string, row_count bigint"
    )


@dataclass(frozen=True)
class TableFolder:
    """Tables stored as ``<path>/<name>.parquet``, each a file or a folder of files."""

    spark: SparkSession
    path: str

    def location(self, name: str) -> str:
        return files.child(self.path, name + SUFFIX)

    def names(self) -> list[str]:
        return [
            name
            for name in files.list_stems(self.spark, self.path, SUFFIX)
            if not files.is_hidden(name)
        ]

    def read(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        """Read a table. Passing ``schema`` avoids a schema inference job."""
        if self._is_switching(name):
            raise RuntimeError(
                f"{self.location(name)} is half replaced; wait, or call finish_replacing"
            )
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(files.escape_glob(self.location(name)))

    def read_all(self, names: Iterable[str] | None = None) -> dict[str, DataFrame]:
        """Read the named tables, or every table in the folder by default."""
        names = self.names() if names is None else list(names)
        return dict(zip(names, run_concurrently(self.spark, self.read, names)))

    def replace(self, name: str, df: DataFrame, **metrics: Column) -> dict[str, Any]:
        """Create or replace a table, and return the ``row_count`` and ``metrics`` observed during the write.

        The new version is fully written to a draft folder before its files are swapped in. The old version
        therefore stays readable if the write fails, and ``df`` may read from the table it replaces.
        """
        df, observation = observe_row_count(df, **metrics)
        self.finish_replacing(name)
        if files.exists(self.spark, self.location(name)):
            df.write.parquet(self._draft(name), mode="overwrite")
            files.create_text(
                self.spark, files.child(self._draft(name), WRITTEN), df.schema.json()
            )
            self.finish_replacing(name)
        else:
            df.write.parquet(self.location(name))
        return observation.get

    def finish_replacing(self, name: str) -> None:
        """Commit a table's draft if it is complete. An interrupted commit resumes where it stopped."""
        if not self._is_switching(name):
            return
        spark = self.spark
        draft_path = self._draft(name)
        table_path = self.location(name)
        if not files.exists(spark, files.child(draft_path, MADE_ROOM)):
            schema = StructType.fromJson(
                json.loads(files.read_text(spark, files.child(draft_path, WRITTEN)))
            )
            create_report_df(spark, [], schema.toDDL()).write.parquet(
                table_path, mode="overwrite"
            )
            files.create_text(spark, files.child(draft_path, MADE_ROOM), "")
        part_files = [
            file_name
            for file_name in files.list_names(spark, draft_path)
            if not files.is_hidden(file_name)
        ]
        for file_name in (*part_files, WRITTEN):
            files.move(
                spark,
                files.child(draft_path, file_name),
                files.child(table_path, file_name),
            )

    def _draft(self, name: str) -> str:
        return f"{self.location(name)}.draft"

    def _is_switching(self, name: str) -> bool:
        return files.exists(self.spark, files.child(self._draft(name), WRITTEN))

    def replace_all(self, tables: Mapping[str, DataFrame]) -> dict[str, int]:
        """Create or replace independent tables concurrently, and return the row count per table."""
        write_metrics = run_concurrently(
            self.spark, lambda name: self.replace(name, tables[name]), tables
        )
        return {
            name: metrics["row_count"] for name, metrics in zip(tables, write_metrics)
        }

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Create or replace a table and read it back."""
        self.replace(name, df)
        return self.read(name, df.schema)

    def store_partitions(
        self, name: str, df: DataFrame, partition_col: str, values: Sequence[Any]
    ) -> DataFrame:
        """Overwrite the partitions for the given dates or numbers, keep all others, and return the new rows."""
        observed_df, observation = observe_row_count(
            df, written=collect_set(col(partition_col).cast("string"))
        )
        writer = observed_df.write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(self.location(name), mode="overwrite", partitionBy=partition_col)
        # Dynamic partition overwrite skips partitions with no incoming rows, so truncate those explicitly.
        for value in set(map(str, values)) - set(observation.get["written"]):
            partition_path = files.child(
                self.location(name), f"{partition_col}={value}"
            )
            if files.exists(self.spark, partition_path):
                df.drop(partition_col).limit(0).write.parquet(
                    partition_path, mode="overwrite"
                )
        return (
            self.read(name, df.schema)
            .filter(col(partition_col).isin(list(values)))
            .select(*df.columns)
        )

    def publish(self, namespace: str) -> None:
        """Register every table in the session catalog as ``namespace.name`` for SQL and reporting tools.

        The namespace is created if missing. Tables are registered as external tables, and existing ones
        are refreshed to pick up the latest version of their files.
        """
        self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {quote_identifier(namespace)}")
        for name in self.names():
            table = f"{quote_identifier(namespace)}.{quote_identifier(name)}"
            if self.spark.catalog.tableExists(table):
                self.spark.catalog.refreshTable(table)
            else:
                self.spark.catalog.createTable(
                    table,
                    files.qualify_path(self.spark, self.location(name)),
                    "parquet",
                )
