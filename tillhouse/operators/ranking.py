"""Exact row numbers, running totals, ntiles and lead values for groups too large for one task.

A window function sorts each window partition in a single task. These operators instead sort the table into
range partitions whose boundaries can fall anywhere, even inside a group. Each partition is processed
independently, and a summary with one row per partition and group carries state across the boundaries.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    lead,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from tillhouse.functions import ColumnOrName, as_column
from tillhouse.operators.checkpoints import checkpoint
from tillhouse.operators.joins import join_group_summary, join_groups


def _range_partition_and_sort(
    df: DataFrame, order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Range-partition and sort, adding the partition id ``_slice`` and a ``_row`` id consecutive within it.

    Spark resamples the range bounds for every query, so the result is checkpointed before anything
    is derived from it.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    id_columns = {"_slice": spark_partition_id(), "_row": monotonically_increasing_id()}
    return checkpoint(sorted_df.withColumns(id_columns)).rows


def _summarize_partitions(
    sorted_df: DataFrame, by: Sequence[str], sum_columns: Sequence[str] = ()
) -> DataFrame:
    """Per partition and group, compute ``_first_row``, ``_size`` and the row count and sums of preceding partitions."""
    partition_stats = sorted_df.groupBy(*by, "_slice").agg(
        F.min("_row").alias("_first_row"),
        count("*").alias("_size"),
        *(F.sum(column).alias(column) for column in sum_columns),
    )
    window = Window.partitionBy(*by).orderBy("_slice")

    def sum_preceding(column: str) -> Column:
        return coalesce(
            F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1)),
            lit(0),
        )

    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return partition_stats.select(
        *by,
        "_slice",
        "_first_row",
        "_size",
        F.sum("_size").over(unbounded_window).alias("_group_size"),
        sum_preceding("_size").alias("_rows_before"),
        *(sum_preceding(column).alias(f"_{column}_before") for column in sum_columns),
    )


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    totals: Mapping[str, str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add each row's 1-based ``position`` in its group and running sums up to and including that row.

    ``totals`` maps each new column to the column it sums, with nulls treated as 0. ``order_by`` must
    leave no ties.
    """
    sorted_df = _range_partition_and_sort(df, [*by, *order_by])
    summary = checkpoint(_summarize_partitions(sorted_df, by, list(totals.values())))
    running_window = (
        Window.partitionBy("_slice", *by)
        .orderBy("_row")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_totals = sorted_df.withColumns(
        {
            name: coalesce(F.sum(column).over(running_window), lit(0))
            for name, column in totals.items()
        }
    )
    return join_groups(local_totals, summary.lookup(), [*by, "_slice"]).select(
        *df.columns,
        (col("_rows_before") + col("_row") - col("_first_row") + 1).alias("position"),
        *(
            (col(name) + col(f"_{column}_before")).alias(name)
            for name, column in totals.items()
        ),
    )


def with_ntiles(
    df: DataFrame,
    scores: Mapping[str, Column],
    tie_break: str,
    by: Sequence[str] = (),
    tiles: int = 4,
) -> DataFrame:
    """Add equal-count tile numbers, exactly matching ``ntile``, for several orderings at once.

    ``scores`` maps each new column to the value it ranks: ascending, nulls first, then by ``tie_break``,
    which must be unique within a group. All orderings share one sort, used only to find the last row of
    each tile. Rows are then scored in place against those cut points. ``df`` is read more than once, so
    pass a stored table or a checkpoint.
    """
    if tiles < 2:
        raise ValueError(f"There must be at least two tiles, not {tiles}")

    def sort_key(value: ColumnOrName) -> Column:
        return struct(
            as_column(value).alias("value"), col(tie_break).alias("tie_break")
        )

    ordering = col("_ordering")
    stacked = df.withColumn(
        "_ordering", explode(sequence(lit(0), lit(len(scores) - 1)))
    ).select(
        *by,
        ordering,
        *(
            when(ordering == n, value).alias(name)
            for n, (name, value) in enumerate(scores.items())
        ),
        tie_break,
    )
    sorted_df = _range_partition_and_sort(stacked, stacked.columns)
    boundaries = checkpoint(
        _compute_ntile_boundaries(
            _summarize_partitions(sorted_df, [*by, "_ordering"]), tiles
        )
    )
    cut_points = (
        sorted_df.join(boundaries.lookup(), "_row")
        .groupBy(*by)
        .agg(
            *(
                collect_list(when(ordering == n, sort_key(name))).alias(name)
                for n, name in enumerate(scores)
            )
        )
    )
    return join_group_summary(
        df, boundaries.lookup(cut_points) if by else cut_points, by
    ).withColumns(
        {
            name: score_by_cut_points(sort_key(value), col(name), tiles)
            for name, value in scores.items()
        }
    )


def _compute_ntile_boundaries(summary: DataFrame, tiles: int) -> DataFrame:
    """Return the final ``_row`` of every tile except the last. Remainder rows go to the earlier tiles."""
    tile = col("_tile")
    group_size = col("_group_size")
    position = tile * call_function("div", group_size, lit(tiles)) + least(
        tile, group_size % tiles
    )
    offset = position - col("_rows_before") - 1
    return (
        summary.withColumn("_tile", explode(sequence(lit(1), lit(tiles - 1))))
        .filter((offset >= 0) & (offset < col("_size")))
        .select((col("_first_row") + offset).alias("_row"))
    )


def score_by_cut_points(value: Column, cut_points: Column, tiles: int) -> Column:
    """Return 1 plus the number of cut points strictly below ``value``, checking at most ``tiles - 1`` of them."""
    return sum(
        (when(value > get(cut_points, n), 1).otherwise(0) for n in range(tiles - 1)),
        lit(1),
    )


def with_next_value(
    df: DataFrame, column: str, by: Sequence[str], name: str
) -> DataFrame:
    """Add the next larger value of ``column`` in the row's group, as ``lead`` does; null for the last row.

    The values must be distinct and non-null within a group.
    """
    sorted_df = _range_partition_and_sort(df, [*by, column])
    partition_starts = sorted_df.groupBy(*by, "_slice").agg(
        F.min(column).alias("_start")
    )
    next_start = lead("_start").over(Window.partitionBy(*by).orderBy("_slice"))
    boundaries = partition_starts.select(
        *by, "_slice", next_start.alias("_next_start")
    ).dropna(subset="_next_start")
    local_leads = sorted_df.withColumn(
        name, lead(column).over(Window.partitionBy(*by, "_slice").orderBy(column))
    )
    return join_groups(local_leads, boundaries, [*by, "_slice"], "left").select(
        *df.columns, coalesce(name, "_next_start").alias(name)
    )


def top_per_group(
    df: DataFrame, by: Sequence[str], order_by: Sequence[ColumnOrName], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their ``position``.

    Spark pushes a small limit like this down to every input partition before the shuffle, so a skewed
    group is already reduced when it is shuffled.
    """
    position = row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= limit)


def preview(
    df: DataFrame, order_by: Sequence[ColumnOrName] = (), limit: int = 5
) -> DataFrame:
    """Return the first ``limit`` rows. Pass ``order_by`` for a deterministic result."""
    return (df.orderBy(*order_by) if order_by else df).limit(limit)
