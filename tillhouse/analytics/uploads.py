"""Parse and validate point-of-sale exports uploaded for basket analysis, stored as one row per line of text.

The columns are ``upload_id``, ``line_no`` and ``csv_line``; line 1 is the header. Lines are parsed
independently and joined to their header, so an upload never has to fit in a single task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    array_size,
    col,
    count_if,
    explode,
    get,
    lit,
    nullif,
    nullifzero,
    size,
    when,
)

from tillhouse.functions.csv_text import csv_fields, strip_byte_order_mark
from tillhouse.operators.checkpoints import checkpoint
from tillhouse.operators.ranking import top_per_group

REQUIRED_COLUMNS = ("order_id", "category_name")

# Possible statuses of a data line in an accepted upload, in order of precedence.
LINE_STATUSES = ("blank", "malformed", "keyless", "itemless", "usable")


def _position(name: str) -> Column:
    return col(f"{name}_position")


def _headers(uploads: DataFrame) -> DataFrame:
    """Return the ``field_count`` and required column positions for each upload that has a header line."""
    names = csv_fields(strip_byte_order_mark("csv_line")).alias("names")
    positions = (
        nullifzero(array_position("names", name)).cast("int").alias(f"{name}_position")
        for name in REQUIRED_COLUMNS
    )
    header_lines = uploads.filter(col("line_no") == 1).select("upload_id", names)
    return header_lines.select(
        "upload_id", array_size("names").alias("field_count"), *positions
    )


def _missing_columns() -> Column:
    missing = (when(_position(name).isNull(), name) for name in REQUIRED_COLUMNS)
    return array_compact(array(*missing)).alias("missing_columns")


def classify_lines(uploads: DataFrame) -> DataFrame:
    """Annotate each line with its upload's ``missing_columns``, its ``status`` and the two required values.

    The status is ``header``, ``rejected`` if the upload is missing a column, or one of ``LINE_STATUSES``. An
    empty ``order_id`` or ``category_name`` becomes null; all other values are left unchanged.
    """
    headers = checkpoint(_headers(uploads))
    value_cols = {
        name: nullif(get("fields", _position(name) - 1), lit(""))
        for name in REQUIRED_COLUMNS
    }
    status = (
        when(col("line_no") == 1, "header")
        .when(
            _position("order_id").isNull() | _position("category_name").isNull(),
            "rejected",
        )
        .when(col("csv_line") == "", "blank")
        .when(~array_size("fields").eqNullSafe(col("field_count")), "malformed")
        .when(value_cols["order_id"].isNull(), "keyless")
        .when(value_cols["category_name"].isNull(), "itemless")
        .otherwise("usable")
    )
    # Use explode so each line is parsed once. The optimizer would inline a plain column into every
    # downstream filter on the status and re-parse the line for each condition.
    parsed = uploads.join(headers.lookup(), "upload_id", "left").withColumn(
        "fields", explode(array(csv_fields("csv_line")))
    )
    return parsed.select(
        *uploads.columns,
        _missing_columns(),
        status.alias("status"),
        *(value.alias(name) for name, value in value_cols.items()),
    )


def validation_report(lines: DataFrame) -> DataFrame:
    """Report whether each upload is accepted and, if so, its line counts by status."""
    counts = lines.groupBy("upload_id", "missing_columns").agg(
        count_if(col("status") != "header").alias("data_lines"),
        *(count_if(col("status") == status).alias(status) for status in LINE_STATUSES),
    )
    is_accepted = size("missing_columns") == 0
    return counts.select(
        "upload_id",
        is_accepted.alias("accepted"),
        "missing_columns",
        "data_lines",
        *(
            when(is_accepted, col(status)).alias(f"{status}_lines")
            for status in LINE_STATUSES
        ),
    )


def rejected_uploads(uploads: DataFrame) -> DataFrame:
    """Return uploads missing a required column, with their ``missing_columns``. Only headers are parsed."""
    upload_headers = (
        uploads.select("upload_id")
        .distinct()
        .join(_headers(uploads), "upload_id", "left")
    )
    return upload_headers.select("upload_id", _missing_columns()).filter(
        size("missing_columns") > 0
    )


def quarantined_lines(lines: DataFrame) -> DataFrame:
    """Return lines that are malformed or missing an order id, with the ``reason``, for the uploader to fix."""
    invalid_lines = lines.filter(col("status").isin("malformed", "keyless"))
    return invalid_lines.select(
        "upload_id", "line_no", col("status").alias("reason"), "csv_line"
    )


def order_lines(lines: DataFrame) -> DataFrame:
    """Select the input for basket analysis. A line without a category still contributes to the order count."""
    return lines.filter(col("status").isin("itemless", "usable")).select(
        *REQUIRED_COLUMNS
    )


def preview_uploads(uploads: DataFrame, limit: int = 5) -> DataFrame:
    """Parse each upload's first ``limit`` non-empty data lines into ``fields``, or null if the quoting is invalid."""
    data_lines = uploads.filter((col("line_no") > 1) & (col("csv_line") != ""))
    preview_lines = top_per_group(data_lines, ["upload_id"], ["line_no"], limit)
    return preview_lines.select(
        "upload_id", "line_no", csv_fields("csv_line").alias("fields")
    )
