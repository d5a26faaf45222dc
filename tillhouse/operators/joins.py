"""Joins that keep partitions balanced when the join key is skewed."""

import math
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
)

from tillhouse.operators.checkpoints import BROADCAST_STORED_BYTES, fits_broadcast
from tillhouse.session import MAX_SHUFFLE_PARTITIONS

REPEATS_PER_ARRAY = 10_000

# A narrow row takes several hundred bytes in the sorts and hash tables of the task that joins and aggregates it.
ROWS_PER_TASK = 400_000
# A partition larger than this multiple of ROWS_PER_TASK is considered to contain a hot key.
HOT_PARTITION_TASKS = 4
# A few keys that each fill this fraction of a partition can hash to the same one without overloading it.
MAX_KEY_SHARE = 0.25
# Maximum number of values that Spark's freqItems can track.
MAX_HOT_KEYS = 10_000


def estimate_join_partitions(sides: Sequence[DataFrame], key: str) -> int | None:
    """Estimate the partition count for an inner join of ``sides`` on ``key``, at about ``ROWS_PER_TASK`` rows each.

    Adaptive query execution (AQE) sizes partitions by compressed bytes, so it coalesces millions of narrow rows
    into one task. It respects an explicit partition count, but then does not split skewed partitions either.
    Return None, leaving the join to AQE, if a hot key would overload a partition or all rows fit in one task.
    """
    keys = union_all(side.select(key) for side in sides).filter(col(key).isNotNull())
    num_tasks = math.ceil(keys.count() / ROWS_PER_TASK)
    if num_tasks < 2:
        return None
    # Spark would reshuffle both sides if they had fewer partitions than the session setting.
    min_partitions = int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitions = max(min_partitions, min(num_tasks, MAX_SHUFFLE_PARTITIONS))
    (max_partition_rows,) = (
        keys.groupBy(pmod(F.hash(key), lit(partitions)))
        .count()
        .agg(F.max("count"))
        .first()
    )
    return (
        partitions
        if max_partition_rows <= HOT_PARTITION_TASKS * ROWS_PER_TASK
        else None
    )


def estimate_lookup_partitions(lookup: DataFrame) -> int:
    """Estimate the partition count for ``lookup``, or return 0 if its row count and size allow a broadcast."""
    row_text = concat_ws("", *(col(name).cast("string") for name in lookup.columns))
    count, size = lookup.agg(F.count("*"), F.sum(octet_length(row_text))).first()
    return (
        0
        if fits_broadcast(count) and (size or 0) <= BROADCAST_STORED_BYTES
        else math.ceil(count / ROWS_PER_TASK)
    )


def join_balanced(
    rows: DataFrame, lookup: DataFrame, key: str, partitions: int
) -> DataFrame:
    """Inner-join ``rows`` to a large ``lookup`` in balanced ``partitions``, regardless of key skew in ``rows``.

    Hot keys use a broadcast join against their part of the lookup, and all other rows are shuffled. Detecting
    hot keys takes one pass and no shuffle; it may return false positives, which do not affect the result.
    """
    (hot_keys,) = rows.freqItems(
        [key], max(MAX_KEY_SHARE / partitions, 1 / MAX_HOT_KEYS)
    ).first()
    is_hot = col(key).isin([value for value in hot_keys if value is not None])
    hot_joined = rows.filter(is_hot).join(broadcast(lookup.filter(is_hot)), key)
    cold_rows, cold_lookup = (
        side.filter(~is_hot).repartition(partitions, key) for side in (rows, lookup)
    )
    return hot_joined.unionByName(cold_rows.join(cold_lookup.hint("merge"), key))


def join_skewed(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join potentially skewed ``rows`` to a ``lookup`` that was aggregated on the join keys.

    AQE splits a skewed partition only if both sides of the join read directly from a shuffle. A side that
    was just aggregated on the join keys is already partitioned and is not reshuffled, which would leave
    the hot key in one task. Adding a hash of the keys as an extra join key forces a shuffle on both sides.
    The result is unchanged, and a small lookup is still broadcast.
    """
    # Cast to the same types first, since equal numbers of different types hash differently.
    dtypes = dict(rows.dtypes)
    key_hash = F.hash(*(col(key).try_cast(dtypes[key]) for key in keys)).alias(
        "_key_hash"
    )
    joined = rows.select("*", key_hash).join(
        lookup.select("*", key_hash), [*keys, "_key_hash"], how
    )
    return joined.drop("_key_hash")


def join_groups(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on grouping columns using null-safe equality.

    Null-safe keys never reuse an earlier partitioning, so skewed groups are split as in ``join_skewed``.
    """
    key_aliases = {key: f"_other_{key}" for key in keys}
    join_condition = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(lookup.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def join_group_summary(
    rows: DataFrame, summary: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add the columns of ``summary``, which has one row per group, to each row of that group.

    An equivalent window function would move each whole group into one task. Without ``by``, the summary
    is a single row and is attached as a scalar subquery.
    """
    if by:
        return join_groups(rows, summary, by)
    summary_struct = summary.select(struct(*summary.columns)).scalar()
    return rows.withColumn("_summary", summary_struct).select(
        *rows.columns, "_summary.*"
    )


def prefilter_by_keys(
    rows: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Prefilter a large table, without a shuffle, before joining it to an incoming ``batch`` on ``keys``.

    Every row that can match is kept. The first key is filtered to the batch's range: if it increases over
    time, as order ids do, Parquet statistics let the scan skip most files. A batch that is small enough to
    broadcast also filters the remaining rows with a semi-join.
    """
    in_range, batch_count = build_key_range_filter(batch, keys[0])
    if not fits_broadcast(batch_count):
        return rows.filter(in_range)
    return rows.filter(in_range).join(
        broadcast(batch.select(*keys)), list(keys), "left_semi"
    )


def build_key_range_filter(rows: DataFrame, key: str) -> tuple[Column, int]:
    """Return a pushdown range predicate matching every ``key`` in ``rows``, including nulls, and the row count."""
    # Collect the bounds as strings to avoid Python's time zone conversion and year range limits.
    bound_exprs = F.min(key).cast("string"), F.max(key).cast("string")
    row_count, non_null_count, *bounds = rows.agg(
        F.count("*"), F.count(key), *bound_exprs
    ).first()
    in_range = col(key).between(
        *(lit(bound).cast(dict(rows.dtypes)[key]) for bound in bounds)
    )
    return (
        in_range if non_null_count == row_count else in_range | col(key).isNull()
    ), row_count


def repeat_rows(rows: DataFrame, count_column: str, number: str) -> DataFrame:
    """Repeat each row ``count_column`` times, adding a zero-based repeat index in the column ``number``."""
    last_index = col(count_column).cast("long") - 1
    chunk_starts = explode(
        sequence(lit(0).cast("long"), last_index, lit(REPEATS_PER_ARRAY))
    )
    indices = explode(
        sequence(number, least(col(number) + REPEATS_PER_ARRAY - 1, last_index))
    )
    return (
        rows.filter(last_index >= 0)
        .withColumn(number, chunk_starts)
        .withColumn(number, indices)
    )


def union_all(parts: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)
