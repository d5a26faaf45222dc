"""Read and write CSV files with headers in a portable format that round-trips losslessly.

Files follow RFC 4180: UTF-8, comma-delimited, with quotes doubled inside quoted fields. A null is an empty
field and an empty string is ``""``, so no null sentinel has to be stored.
"""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    bit_and,
    coalesce,
    col,
    count,
    explode,
    instr,
    lit,
    octet_length,
    struct,
    to_csv,
    when,
)
from pyspark.sql.types import StringType, StructType

from tillhouse.functions import quote_identifier
from tillhouse.functions.csv_text import (
    VALUE_TYPES,
    closes_quoted_field,
    csv_fields,
    matching_types_mask,
    opens_quoted_field,
)
from tillhouse.operators.checkpoints import observe_row_count
from tillhouse.session import run_concurrently, new_scratch_path
from tillhouse.sources import files
from tillhouse.sources.tables import create_report_df

SUFFIX = ".csv"

# A file with quoted line breaks is not splittable and is read by a single task, so cap the file size.
ROWS_PER_FILE = 2_000_000

DECIMAL_DIGITS = 38

# Maps each inferred type to the column kind shown in reports.
KINDS = {
    "bigint": "integer",
    "whole_decimal": "integer",
    "decimal": "number",
    "double": "number",
    "date": "date",
    "timestamp_ntz": "timestamp",
    "timestamp": "timestamp",
    "string": "text",
}

DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    # This defaults to NUL, which causes a NUL that precedes a quote to be dropped.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# ISO 8601 with microseconds. Spark's default write formats truncate to milliseconds.
WRITE_FORMATS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# Nearly every CSV tool reads gzip, and its fastest level already gives most of the size reduction.
GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}
GZIP_SUFFIX = ".gz"


@dataclass(frozen=True)
class InferredColumn:
    name: str
    kind: str
    data_type: str
    missing_count: int


@dataclass(frozen=True)
class InferredTable:
    rows: DataFrame
    row_count: int
    columns: list[InferredColumn]


def write_csv(df: DataFrame, path: str, gzip: bool = False) -> int:
    """Overwrite ``path`` with a folder of CSV files, each with a header, and return the row count."""
    df, observation = observe_row_count(df)
    options = {
        **DIALECT,
        **WRITE_FORMATS,
        "lineSep": "\n",
        "maxRecordsPerFile": ROWS_PER_FILE,
    }
    if len(df.columns) == 1:
        # A null in the only column would produce a blank line, which readers skip. Write an empty string instead.
        options["nullValue"] = '""'
    if gzip:
        options |= GZIP_OPTIONS
    df.write.options(**options).csv(path, mode="overwrite")
    return observation.get["row_count"]


def read_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a CSV file or folder. Without a schema, types are inferred from all values."""
    if schema is None:
        return infer_csv(spark, path).rows
    has_strings = any(isinstance(field.dataType, StringType) for field in schema)
    # The parser reports an unquoted empty field as nullValue. A random sentinel keeps "" distinct from null.
    null_value = uuid.uuid4().hex if has_strings else ""
    reader = spark.read.schema(schema).options(
        **DIALECT, mode="FAILFAST", enforceSchema=False
    )
    pattern = _resolve_read_pattern(spark, path)
    return reader.csv(
        pattern,
        multiLine=has_strings and _has_quoted_line_breaks(spark, pattern),
        nullValue=null_value,
    )


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file, or a folder of files with the same header, as string columns. Empty fields become null."""
    pattern, schema, options = _get_read_config(spark, path)
    return spark.read.schema(schema).options(**options).csv(pattern, mode="FAILFAST")


def read_csv_records(spark: SparkSession, path: str) -> tuple[list[str], DataFrame]:
    """Return the column names and one row per record. Unlike ``read_csv_text``, this tolerates malformed records.

    Each row has the ``file`` name, the ``record`` as text, and its ``fields``, which is null for a malformed
    record. A record is malformed if its field count differs from the header's. Invalid quoting also counts
    as malformed, except in multiline mode, where the parser treats stray quotes as text. Blank lines are skipped.
    """
    pattern, schema, options = _get_read_config(spark, path)
    file = col("_metadata.file_name").alias("file")
    token = f"x{uuid.uuid4().hex}"
    if options["multiLine"] or not schema.names:
        reader = spark.read.schema(StructType([*schema]).add(token, "string")).options(
            **options, columnPruning=False
        )
        values = [col(quote_identifier(name)) for name in schema.names]
        record = coalesce(
            token, to_csv(struct(*values), DIALECT | {"header": False})
        ).alias("record")
        fields = when(
            col(token).isNull(), array(*(coalesce(value, lit("")) for value in values))
        )
        parsed = reader.csv(pattern, columnNameOfCorruptRecord=token).select(
            file, record, fields.alias("fields")
        )
        return schema.names, parsed

    # With a delimiter that never occurs in the data, Spark validates each file's header and returns whole lines.
    lines = spark.read.options(**options, sep=token, quote="").csv(pattern)
    record = col(quote_identifier(lines.columns[0]))
    # Wrapping in explode parses each line only once, however often downstream filters reference its fields.
    parsed = lines.select(
        file, record.alias("record"), explode(array(csv_fields(record))).alias("fields")
    )
    return schema.names, parsed.withColumn(
        "fields", when(array_size("fields") == len(schema), col("fields"))
    )


def _get_read_config(spark: SparkSession, path: str) -> tuple[str, StructType, dict]:
    """Return the glob pattern, an all-string schema built from the header, and the reader options."""
    pattern = _resolve_read_pattern(spark, path)
    is_multiline = _has_quoted_line_breaks(spark, pattern)
    # Spark's multiline header reader cannot find hidden files or files with glob characters in their names.
    is_plain_path = pattern == path and not files.is_hidden(path)
    schema = (
        spark.read.options(**DIALECT)
        .csv(pattern, multiLine=is_multiline and is_plain_path)
        .schema
    )
    return (
        pattern,
        schema,
        DIALECT
        | {
            "multiLine": is_multiline,
            "enforceSchema": not files.is_folder(spark, path),
        },
    )


def _resolve_read_pattern(spark: SparkSession, path: str) -> str:
    """Return an escaped glob for ``path``. Spark skips hidden files like ``_b.csv``, so those are copied first."""
    if files.is_hidden(path) and not files.is_folder(spark, path):
        copy_path = files.child(
            new_scratch_path(spark, "csv"), "copy of " + path.rpartition("/")[2]
        )
        files.copy(spark, path, copy_path)
        return files.escape_glob(copy_path)
    return files.escape_glob(path)


def _has_quoted_line_breaks(spark: SparkSession, pattern: str) -> bool:
    """Check in parallel whether records may span lines. If none do, the files can also be read in splits."""
    lines = spark.read.text(pattern).filter(col("value").contains('"'))
    return not any(
        lines.filter(check("value")).isEmpty()
        for check in (opens_quoted_field, closes_quoted_field)
    )


def infer_csv(spark: SparkSession, path: str) -> InferredTable:
    """Cast each column to the narrowest type that fits all its non-empty values, inferred in a single pass.

    Spark's built-in inference reads prices as floats and treats ``1d`` or ``NaN`` as numbers. Here the
    entire value must match the type, and numbers without an exponent become exact decimals.
    """
    raw_df = read_csv_text(spark, path)
    values = [col(quote_identifier(name)) for name in raw_df.columns]
    row_count, *profiles = raw_df.agg(count("*"), *map(_profile_column, values)).first()
    columns = [
        _infer_column(name, profile, row_count)
        for name, profile in zip(raw_df.columns, profiles)
    ]
    cast_exprs = [
        value.cast(column.data_type).alias(column.name)
        for value, column in zip(values, columns)
    ]
    return InferredTable(raw_df.select(*cast_exprs), row_count, columns)


def _profile_column(value: Column) -> Column:
    length = octet_length(value)
    dot_position = instr(value, ".")
    return struct(
        count(value).alias("filled"),
        coalesce(bit_and(matching_types_mask(value)), lit(0)).alias("fits"),
        F.max(when(dot_position > 0, dot_position - 1).otherwise(length)).alias(
            "whole_digits"
        ),
        F.max(when(dot_position > 0, length - dot_position).otherwise(0)).alias(
            "scale"
        ),
    )


def _infer_column(column_name: str, profile: Row, row_count: int) -> InferredColumn:
    matched_type = next(
        (name for bit, name in enumerate(VALUE_TYPES) if profile.fits >> bit & 1),
        "string",
    )
    data_type = matched_type
    if matched_type in ("whole_decimal", "decimal"):
        precision = profile.whole_digits + profile.scale
        # Numbers beyond the maximum precision stay strings, since float rounding would merge distinct values.
        data_type = (
            f"decimal({precision},{profile.scale})"
            if precision <= DECIMAL_DIGITS
            else "string"
        )
    return InferredColumn(
        column_name, KINDS[matched_type], data_type, row_count - profile.filled
    )


def describe_columns(
    spark: SparkSession, tables: Mapping[str, InferredTable]
) -> DataFrame:
    """Return a schema inference report with one row per table and column."""
    rows = [
        (
            name,
            column.name,
            position,
            column.kind,
            table.row_count,
            column.missing_count,
        )
        for name, table in tables.items()
        for position, column in enumerate(table.columns, 1)
    ]
    schema = "table_name string, column_name string, position int, kind string, row_count bigint, missing_count bigint"
    return create_report_df(spark, rows, schema)


@dataclass(frozen=True)
class CsvFolder:
    """Tables stored as ``<path>/<name>.csv``, each a file or a folder of files. ``gzip`` compresses the output."""

    spark: SparkSession
    path: str
    gzip: bool = False

    @classmethod
    def as_found(cls, spark: SparkSession, path: str) -> "CsvFolder":
        """Open the folder at ``path``, enabling gzip output if it already contains gzipped files."""
        folder = cls(spark, path)
        names = folder.names() if files.exists(spark, path) else []
        return cls(
            spark,
            path,
            any(
                files.list_stems(spark, folder.location(name), GZIP_SUFFIX)
                for name in names
            ),
        )

    def location(self, name: str) -> str:
        return files.child(self.path, name + SUFFIX)

    def names(self) -> list[str]:
        return files.list_stems(self.spark, self.path, SUFFIX)

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        return read_csv(self.spark, self.location(name), schema)

    def replace_all(self, tables: Mapping[str, DataFrame]) -> dict[str, int]:
        """Write each table, overwriting any previous export, and return the row count per table."""
        row_counts = run_concurrently(
            self.spark,
            lambda name: write_csv(tables[name], self.location(name), self.gzip),
            tables,
        )
        return dict(zip(tables, row_counts))

    def load_all(self) -> dict[str, InferredTable]:
        """Load every table with an inferred schema and register each as a temp view of the same name."""
        names = self.names()
        tables = run_concurrently(
            self.spark, lambda name: infer_csv(self.spark, self.location(name)), names
        )
        for name, table in zip(names, tables):
            table.rows.createOrReplaceTempView(quote_identifier(name))
        return dict(zip(names, tables))
