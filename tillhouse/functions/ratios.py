"""Ratios of counts and exact threshold comparisons.

Floating-point error misclassifies values exactly at a threshold: 0.3 / 0.4 evaluates to less than 0.75.
All comparisons therefore cross-multiply integers, using decimals with enough precision for the product
of two row counts.
"""

from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit, when

from tillhouse.functions import ColumnOrName, as_column

Threshold = float | Decimal | Fraction

MAX_DENOMINATOR = 10**12


def as_fraction(value: Threshold) -> Fraction:
    """Convert a number to a fraction, removing floating-point representation error: 0.2 becomes 1/5."""
    return Fraction(value).limit_denominator(MAX_DENOMINATOR)


def as_share(value: Threshold, name: str) -> Fraction:
    """Validate that a setting is in the range (0, 1] and convert it with ``as_fraction``."""
    if not 0 < value <= 1:
        raise ValueError(f"{name} must be above 0 and at most 1, not {value}")
    return as_fraction(value)


def exact_product(left: ColumnOrName, right: ColumnOrName) -> Column:
    return as_column(left).cast("decimal(38,0)") * as_column(right).cast(
        "decimal(38,0)"
    )


def ratio_at_least(
    numerator: ColumnOrName, denominator: ColumnOrName, threshold: Threshold
) -> Column:
    """Check whether ``numerator / denominator`` is at least ``threshold``."""
    bound = as_fraction(threshold)
    return exact_product(numerator, lit(bound.denominator)) >= exact_product(
        denominator, lit(bound.numerator)
    )


def ratio_exceeds(
    numerator: ColumnOrName, denominator: ColumnOrName, threshold: Threshold
) -> Column:
    """Check whether ``numerator / denominator`` is strictly greater than ``threshold``."""
    bound = as_fraction(threshold)
    return exact_product(numerator, lit(bound.denominator)) > exact_product(
        denominator, lit(bound.numerator)
    )


def min_count_for_share(total: ColumnOrName, share: Threshold) -> Column:
    """Return the smallest count that is at least ``share`` of ``total``."""
    bound = as_fraction(share)
    scaled = exact_product(total, lit(bound.numerator)) + (bound.denominator - 1)
    return call_function("div", scaled, lit(bound.denominator))


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator / denominator`` as a double, or null if ``denominator`` is not positive."""
    divisor = as_column(denominator)
    return when(
        divisor > 0, as_column(numerator).cast("double") / divisor.cast("double")
    )


def format_ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Format a ratio of counts to two decimal places, rounding half up: 1/8 becomes ``0.13``."""
    scaled = exact_product(numerator, lit(200)) + as_column(denominator)
    hundredths = call_function("div", scaled, exact_product(denominator, lit(2)))
    return (hundredths * lit(Decimal("0.01"))).cast("string")
