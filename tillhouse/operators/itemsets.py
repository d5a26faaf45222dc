"""Basket construction, one-hot encoding and frequent itemset mining.

A basket is a row with a sorted array ``items``. Its length is bounded by the number of distinct items,
regardless of how many lines the order has.
"""

import json
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_contains,
    array_position,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    posexplode,
    raise_error,
    size,
    sort_array,
    transform,
    when,
)

from tillhouse.functions.itemsets import is_subset, subset, subset_masks
from tillhouse.functions.ratios import Threshold, as_share, ratio, ratio_at_least
from tillhouse.operators.checkpoints import Checkpoint, checkpoint
from tillhouse.operators.joins import join_groups, union_all

# Wider tables are slow to plan and write, so a wider matrix is split across several tables.
MATRIX_COLUMNS = 2_000

# Number of items that fit in a 64-bit mask, with one bit reserved to flag unknown items.
MAX_MASKED_ITEMS = 63

# All subsets of the remaining items are counted in one pass when no row has more than WIDEST_ENUMERATION
# items and there are at most FEW_SUBSETS subsets in total, or SUBSETS_PER_ROW per row on average.
WIDEST_ENUMERATION = 14
FEW_SUBSETS = 500_000
SUBSETS_PER_ROW = 8


def select_basket_lines(
    df: DataFrame, key: str = "order_id", item: str = "category_name"
) -> DataFrame:
    """Select the key and item columns for basket analysis. Raise a ``ValueError`` naming any that are missing."""
    missing = [column for column in (key, item) if column not in df.columns]
    if missing:
        raise ValueError(f"Basket input lacks the columns {', '.join(missing)}")
    return df.select(key, item)


def collect_baskets(
    lines: DataFrame,
    key: str = "order_id",
    item: str = "category_name",
    by: Sequence[str] = (),
    known_items: Sequence | None = None,
) -> DataFrame:
    """Aggregate lines into one basket per group and key.

    Lines with a null key are dropped, and a basket with only null items is empty.

    With ``known_items`` from ``collect_bitmask_items``, baskets are aggregated as bitmasks in generated code,
    which is about twice as fast as ``collect_set``. An item outside ``known_items`` raises an error.
    """
    grouped = lines.filter(col(key).isNotNull()).groupBy(*by, key)
    if not known_items:
        return grouped.agg(sort_array(collect_set(item)).alias("items"))
    if len(known_items) > MAX_MASKED_ITEMS:
        raise ValueError(f"At most {MAX_MASKED_ITEMS} items can be known in advance")
    items = lit(sorted(set(known_items)))
    # An unknown item has position -1, which shifts into the sign bit.
    position = array_position(items, col(item)).cast("int") - 1
    bit = call_function("shiftleft", lit(1).cast("bigint"), position)
    masks = grouped.agg(coalesce(bit_or(bit), lit(0)).alias("mask"))
    error = raise_error(f"The lines hold a {item} that is not among the known items")
    return masks.select(
        *by,
        key,
        when(col("mask") < 0, error).otherwise(subset(items, "mask")).alias("items"),
    )


def collect_bitmask_items(dimension: DataFrame, item: str) -> list | None:
    """Collect the distinct items of a dimension table, or return None if there are too many for a bitmask."""
    item_rows = (
        dimension.select(item)
        .dropna()
        .distinct()
        .orderBy(item)
        .take(MAX_MASKED_ITEMS + 1)
    )
    return [row[0] for row in item_rows] if len(item_rows) <= MAX_MASKED_ITEMS else None


def build_basket_patterns(baskets: DataFrame, by: Sequence[str] = ()) -> Checkpoint:
    """Deduplicate and checkpoint baskets, counting occurrences as ``weight``.

    At category level this leaves only thousands of rows.
    """
    return checkpoint_patterns(
        baskets.groupBy(*by, "items").agg(count("*").alias("weight"))
    )


def checkpoint_patterns(df: DataFrame, **metrics: Column) -> Checkpoint:
    """Checkpoint weighted rows with a unique ``pattern`` id, recording total weight as the ``baskets`` metric."""
    patterns = df.withColumn("pattern", monotonically_increasing_id())
    return checkpoint(patterns, baskets=coalesce(F.sum("weight"), lit(0)), **metrics)


def vocabulary(baskets: DataFrame) -> list[str]:
    """Return the sorted distinct item names, which become the columns of the one-hot matrix."""
    return [
        row.item
        for row in baskets.select(explode("items").alias("item"))
        .distinct()
        .orderBy("item")
        .collect()
    ]


def string_array_literal(names: Sequence[str]) -> Column:
    """Build a single constant array column from any number of names."""
    return from_json(lit(json.dumps(list(names))), "array<string>")


def one_hot_flags(
    baskets: DataFrame, items: Sequence[str], key: str = "order_id"
) -> DataFrame:
    """One-hot encode each basket as a boolean array ``flags``, with one element for each of ``items``."""
    flags = transform(
        string_array_literal(items), lambda item: array_contains("items", item)
    )
    return baskets.select(key, flags.alias("flags"))


def one_hot_matrix(
    baskets: DataFrame, items: Sequence[str], key: str = "order_id"
) -> list[DataFrame]:
    """One-hot encode baskets as boolean columns named after ``items``, at most ``MATRIX_COLUMNS`` per DataFrame.

    Spark column names are case-insensitive. Items that collide with each other or with ``key`` when case
    is ignored get their position in ``items`` appended, as in ``Locks#3``.
    """
    name_counts = Counter(name.lower() for name in (key, *items))
    names = [
        f"{item}#{n}" if name_counts[item.lower()] > 1 else item
        for n, item in enumerate(items, 1)
    ]
    columns = [
        array_contains("items", item).alias(name) for item, name in zip(items, names)
    ]
    starts = range(0, max(len(columns), 1), MATRIX_COLUMNS)
    return [
        baskets.select(key, *columns[start : start + MATRIX_COLUMNS])
        for start in starts
    ]


def frequent_itemsets(
    baskets: DataFrame,
    min_support: Threshold = 0.2,
    by: Sequence[str] = (),
    min_count: int = 1,
    min_baskets: int = 1,
) -> DataFrame:
    """Return every itemset that occurs in at least ``min_support`` of a group's baskets. See ``mine_patterns``."""
    support_threshold = as_share(min_support, "min_support")
    return mine_patterns(
        build_basket_patterns(baskets, by),
        support_threshold,
        by,
        min_count,
        min_baskets,
    )


def mine_patterns(
    patterns: Checkpoint,
    min_support: Threshold = 0.2,
    by: Sequence[str] = (),
    min_count: int = 1,
    min_baskets: int = 1,
) -> DataFrame:
    """Mine frequent itemsets from ``build_basket_patterns`` output: ``items``, ``freq``, ``support``, ``baskets``.

    An itemset must meet both ``min_support`` and ``min_count`` within its group. Groups with fewer than
    ``min_baskets`` baskets are excluded.

    This is pattern growth on projected databases (Han, Pei and Yin, 2000). A row represents the baskets
    that contain a frequent ``prefix``, and ``rest`` lists the later items that could extend it. Each pass
    counts the extensions, prunes the infrequent ones from ``rest``, merges the resulting duplicate rows
    and moves one item into the prefix. Unlike MLlib's ``FPGrowth``, it supports weights, mines all groups
    together, each against its own threshold, and keeps no tree in memory.

    The number of frequent items is at most the mean basket length divided by ``min_support``. After the
    first pass this bounds the width of every row, regardless of the longest basket or the data volume.
    """
    support_threshold = as_share(min_support, "min_support")
    group = [*by, "baskets"]

    def count_frequent(occurrences: DataFrame, *keys: str) -> DataFrame:
        counts = occurrences.groupBy(*group, *keys).agg(F.sum("weight").alias("freq"))
        return counts.filter(
            ratio_at_least("freq", "baskets", support_threshold)
            & (col("freq") >= min_count)
        )

    if by:
        with_totals = join_groups(
            patterns.rows,
            patterns.rows.groupBy(*by).agg(F.sum("weight").alias("baskets")),
            by,
        )
    else:
        with_totals = patterns.rows.withColumn(
            "baskets", lit(patterns.metrics["baskets"]).cast("bigint")
        )
    projected = with_totals.filter(col("baskets") >= min_baskets).select(
        *group,
        F.slice("items", 1, 0).alias("prefix"),
        col("items").alias("rest"),
        "pattern",
        "weight",
    )
    mined = []
    while True:
        occurrences = projected.withColumn("item", explode("rest")).drop("rest")
        extensions = checkpoint(count_frequent(occurrences, "prefix", "item"))
        mined.append(
            extensions.rows.select(
                *group, array_append("prefix", col("item")).alias("items"), "freq"
            )
        )
        pruned = _prune_infrequent_items(occurrences, extensions, group)
        if _can_enumerate(pruned):
            mined.append(count_frequent(_enumerate_itemsets(pruned.rows), "items"))
            return union_all(mined).select(
                *by,
                "items",
                "freq",
                ratio("freq", "baskets").alias("support"),
                "baskets",
            )
        projected = _move_item_to_prefix(pruned.rows, group)


def _prune_infrequent_items(
    occurrences: DataFrame, extensions: Checkpoint, group: Sequence[str]
) -> Checkpoint:
    keys = [*group, "prefix"]
    frequent = join_groups(
        occurrences, extensions.lookup(), [*keys, "item"], "left_semi"
    )
    pruned = frequent.groupBy(*keys, "pattern", "weight").agg(
        sort_array(collect_list("item")).alias("rest")
    )
    width = size("rest")
    merged = (
        pruned.filter(width >= 2)
        .groupBy(*keys, "rest")
        .agg(F.sum("weight").alias("weight"))
    )
    return checkpoint_patterns(
        merged, widest=F.max(width), subsets=F.sum(F.pow(2, width))
    )


def _can_enumerate(patterns: Checkpoint) -> bool:
    if patterns.count == 0:
        return True
    max_subsets = max(FEW_SUBSETS, SUBSETS_PER_ROW * patterns.count)
    return (
        patterns.metrics["widest"] <= WIDEST_ENUMERATION
        and patterns.metrics["subsets"] <= max_subsets
    )


def _enumerate_itemsets(patterns: DataFrame) -> DataFrame:
    with_masks = patterns.withColumn("mask", explode(subset_masks("rest"))).filter(
        bit_count("mask") >= 2
    )
    return with_masks.withColumn("items", concat("prefix", subset("rest", "mask")))


def _move_item_to_prefix(patterns: DataFrame, group: Sequence[str]) -> DataFrame:
    exploded = patterns.select(
        "*", posexplode(F.slice("rest", 1, size("rest") - 1)).alias("index", "item")
    )
    return exploded.select(
        *group,
        array_append("prefix", col("item")).alias("prefix"),
        F.slice("rest", col("index") + 2, size("rest")).alias("rest"),
        "pattern",
        "weight",
    )


def join_contained_itemsets(
    patterns: DataFrame, itemsets: DataFrame, itemset_column: str
) -> DataFrame:
    """Join each row of ``patterns`` to the rows of ``itemsets`` whose non-empty itemset it contains.

    A basket can only contain an itemset if it contains its first item, which allows an equi-join on that item.
    """
    by_item = patterns.withColumn("_item", explode("items"))
    by_first_item = itemsets.withColumn("_item", get(itemset_column, 0))
    return (
        by_item.join(by_first_item, "_item")
        .filter(is_subset(itemset_column, "items"))
        .drop("_item")
    )
