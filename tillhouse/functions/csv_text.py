"""Strict RFC 4180 parsing of single CSV lines, and type inference for string values.

``from_csv`` requires one schema for all rows and silently repairs malformed quoting. Each upload has its
own header and its malformed lines must be reported, so lines are parsed with regular expressions instead.
Possessive quantifiers keep matching linear and avoid stack overflows on lines of any length.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

from tillhouse.functions import ColumnOrName, as_column

QUOTED_TEXT = '(?:[^"]++|"")*+'
FIELD = f'(?:"{QUOTED_TEXT}"|[^",]*+)'

# Matches a field the way lenient parsers do: a quote is special only at the start of the field.
LOOSE_FIELD = f'(?:"{QUOTED_TEXT}"|(?!"))[^,]*+'

DATE = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIMESTAMP = DATE + r"[T ][0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]++)?)?"
INTEGER = "[+-]?[0-9]++"
DECIMAL = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"

# Full-match pattern for each type. Within a family, a value can be widened to any later type.
TYPE_FAMILIES = (
    {
        "bigint": INTEGER,
        "whole_decimal": INTEGER,
        "decimal": DECIMAL,
        "double": f"{DECIMAL}[eE][+-]?[0-9]++",
    },
    {
        "date": DATE,
        "timestamp_ntz": TIMESTAMP,
        "timestamp": TIMESTAMP + "(?:Z|[+-][0-9]{2}:[0-9]{2})",
    },
)
VALUE_TYPES = tuple(name for family in TYPE_FAMILIES for name in family)

# Types for which a pattern match is not enough: the value must also be in range or a valid date or time.
CHECKED_BY_CAST = ("bigint", "date", "timestamp_ntz", "timestamp")


def _matches(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def strip_byte_order_mark(line: ColumnOrName) -> Column:
    return regexp_replace(line, r"\A\x{FEFF}", "")


def csv_fields(line: ColumnOrName) -> Column:
    """Split a CSV line into unquoted field values; return null if its quoting is malformed."""
    text = as_column(line)
    raw_fields = regexp_extract_all(concat(text, lit(",")), lit(f"({FIELD}),"), 1)
    return when(~text.contains('"'), split(text, ",")).when(
        _matches(text, f"{FIELD}(?:,{FIELD})*+"), transform(raw_fields, _unquote)
    )


def opens_quoted_field(line: ColumnOrName) -> Column:
    """Check whether the line opens a quoted field that continues on the next line."""
    return _matches(as_column(line), f'(?:{LOOSE_FIELD},)*+"{QUOTED_TEXT}')


def closes_quoted_field(line: ColumnOrName) -> Column:
    """Check whether the line could close a quoted field opened on an earlier line."""
    return as_column(line).rlike(rf'\A{QUOTED_TEXT}"(?:,|\z)')


def _unquote(field: Column) -> Column:
    content = field.substr(lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(content, lit('""'), lit('"'))).otherwise(
        field
    )


def matching_types_mask(value: ColumnOrName) -> Column:
    """Return a bitmask of the ``VALUE_TYPES`` compatible with the entire value, or null for null input."""
    text = as_column(value)
    mask = when(text.isNull(), None)
    for family in TYPE_FAMILIES:
        bits = [1 << VALUE_TYPES.index(type_name) for type_name in family]
        for i, (type_name, pattern) in enumerate(family.items()):
            is_valid = (
                text.try_cast(type_name).isNotNull()
                if type_name in CHECKED_BY_CAST
                else lit(True)
            )
            mask = mask.when(_matches(text, pattern) & is_valid, sum(bits[i:]))
    return mask.otherwise(0)
