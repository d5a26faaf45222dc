"""Date arithmetic that is independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import dayofmonth, lit, quarter, to_date, trunc

from tillhouse.functions import ColumnOrName


def date_parts(date_col: ColumnOrName) -> list[Column]:
    """Extract ``year``, ``quarter``, ``month`` and ``day`` columns from a date."""
    return [
        F.year(date_col).alias("year"),
        quarter(date_col).alias("quarter"),
        F.month(date_col).alias("month"),
        dayofmonth(date_col).alias("day"),
    ]


def date_key(date_col: ColumnOrName) -> Column:
    """Convert a date to an integer key in yyyymmdd format."""
    return (
        F.year(date_col).cast("bigint") * 10000
        + F.month(date_col) * 100
        + dayofmonth(date_col)
    )


def month_diff(end: ColumnOrName, start: ColumnOrName) -> Column:
    """Count month boundaries between two dates: 31 May to 1 June is 1, whereas ``months_between`` gives 0.03."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def month_start(date_col: ColumnOrName) -> Column:
    return trunc(date_col, "month")


def quarter_start(date_col: ColumnOrName) -> Column:
    return trunc(date_col, "quarter")


def midnight(day: date) -> Column:
    """Return the start of ``day`` as a timestamp without time zone."""
    return lit(day).cast("timestamp_ntz")


def is_late_arriving(order_date: ColumnOrName, recorded_at: ColumnOrName) -> Column:
    """Check whether a row was recorded after the refresh that closed its order's quarter."""
    return quarter_start(to_date(recorded_at)) > quarter_start(order_date)


def quarter_starts(start: date, end: date) -> list[date]:
    """Return all quarter start dates between ``start`` and ``end``, inclusive."""
    candidates = (
        date(year, month, 1)
        for year in range(start.year, end.year + 1)
        for month in (1, 4, 7, 10)
    )
    return [candidate for candidate in candidates if start <= candidate <= end]
