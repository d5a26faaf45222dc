"""Exact monetary arithmetic. Decimal sums, and therefore revenue rankings, do not depend on partition order."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from tillhouse.functions import ColumnOrName, as_column

AMOUNT_TYPE = "decimal(33,6)"
TOTAL_TYPE = "decimal(38,6)"

# Multiplier that converts a discount in each unit to a fraction of the price.
DISCOUNT_UNITS = {"percent": Decimal("0.01"), "fraction": Decimal("1")}


def sales_amount(
    quantity: ColumnOrName = "quantity",
    price: ColumnOrName = "list_price",
    discount: ColumnOrName = "discount",
    unit: str = "percent",
) -> Column:
    """Compute quantity times price, net of discount and unrounded; return null if any input is null."""
    if unit not in DISCOUNT_UNITS:
        raise ValueError(
            f"Discount unit must be one of {sorted(DISCOUNT_UNITS)}, not {unit!r}"
        )
    net_fraction = 1 - as_column(discount) * lit(DISCOUNT_UNITS[unit])
    return (as_column(quantity) * as_column(price) * net_fraction).cast(AMOUNT_TYPE)


def total_amount(amount: ColumnOrName = "sales_amount") -> Column:
    """Sum the amounts in a group, returning 0 if all are null."""
    return coalesce(F.sum(amount), lit(0)).cast(TOTAL_TYPE)


def total_units(quantity: ColumnOrName = "quantity") -> Column:
    """Sum the integer quantities in a group, returning 0 if all are null."""
    return coalesce(F.sum(quantity), lit(0))
