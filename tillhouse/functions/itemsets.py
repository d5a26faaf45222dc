"""Column expressions for itemsets, represented as sorted arrays without duplicates or nulls."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    bit_get,
    lit,
    raise_error,
    sequence,
    sort_array,
    when,
)

from tillhouse.functions import ColumnOrName, as_column

# Safety limit. Mining only enumerates subsets of much smaller itemsets and extends larger ones one item at a time.
MAX_ENUMERATED_ITEMS = 20


def itemset_label(items: ColumnOrName) -> Column:
    """Sort the items and join them with a comma and a space."""
    return array_join(sort_array(items).cast("array<string>"), ", ")


def is_subset(items: ColumnOrName, superset: ColumnOrName) -> Column:
    return F.size(array_except(items, superset)) == 0


def subset_masks(items: ColumnOrName) -> Column:
    """Return a bitmask for each non-empty subset of a non-empty itemset. Fails above ``MAX_ENUMERATED_ITEMS``."""
    size = F.size(items)
    size_error = raise_error(
        f"An itemset has more than {MAX_ENUMERATED_ITEMS} items; raise the support"
    )
    return when(
        size <= MAX_ENUMERATED_ITEMS, sequence(lit(1), F.pow(2, size).cast("int") - 1)
    ).otherwise(size_error)


def subset(items: ColumnOrName, mask: ColumnOrName) -> Column:
    """Select the items whose corresponding bit is set in ``mask``."""
    return F.filter(items, lambda _, position: bit_get(as_column(mask), position) == 1)
