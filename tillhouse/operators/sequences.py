"""Sequential pattern mining with a single item per sequence element."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_min,
    col,
    collect_list,
    count,
    lit,
    monotonically_increasing_id,
)

from tillhouse.functions.ratios import Threshold, as_share, ratio
from tillhouse.operators.checkpoints import checkpoint
from tillhouse.operators.joins import union_all


def mine_frequent_sequences(
    events: DataFrame,
    key_col: str,
    day_col: str,
    item_col: str,
    min_support: Threshold,
    max_length: int,
) -> DataFrame:
    """Return ``sequence``, ``freq`` and ``support`` for sequences supported by at least ``min_support`` of all keys.

    A key supports a sequence if its events contain those items in order on strictly increasing days. Events
    with a null item only contribute to the total key count.

    Uses prefix growth with pseudo-projection (Pei et al., 2001). Matching each item as early as possible
    never misses a supporting key, so only one row is stored per key and frequent prefix: the day the match
    ends. There is also one row per key and frequent item, listing the days it occurs. An item extends a match
    if it last occurs after the match ends. The row count per key therefore depends only on the frequent
    prefixes and items, not on how often each item recurs.
    """
    threshold = as_share(min_support, "min_support")
    if max_length < 1:
        raise ValueError(f"max_length must be at least 1, not {max_length}")
    valid_events = (
        events.select(key_col, day_col, item_col)
        .toDF("key", "day", "item")
        .dropna(subset=["key", "day"])
    )
    by_item = valid_events.distinct().groupBy("key", "item")
    timelines = checkpoint(
        by_item.agg(collect_list("day").alias("days"), F.max("day").alias("last_day"))
    ).rows
    key_count = timelines.select("key").distinct().count()
    is_frequent = col("freq") >= math.ceil(threshold * key_count)

    # Use numeric IDs for items and sequences inside the loop, as they are much cheaper to group by.
    counts = (
        timelines.dropna(subset="item")
        .groupBy("item")
        .agg(count("*").alias("freq"))
        .filter(is_frequent)
    )
    singletons = checkpoint(
        counts.withColumns(
            {"sequence": array("item"), "number": monotonically_increasing_id()}
        )
    )
    item_ids = singletons.lookup(
        singletons.rows.select("item", col("number").alias("item_number"))
    )
    item_days = timelines.join(item_ids, "item").drop("item")
    matches = item_days.select(
        "key",
        col("item_number").alias("prefix"),
        array_min("days").alias("matched_day"),
    )
    next_day = array_min(F.filter("days", lambda day: day > col("matched_day")))

    levels = [singletons]
    while len(levels) < max_length and levels[-1].count:
        prefixes = levels[-1].lookup(
            levels[-1].rows.select(col("number").alias("prefix"), "sequence")
        )
        # Checkpoint matches that will be extended again. The final, largest set is only counted.
        if len(levels) + 1 < max_length:
            matches = checkpoint(matches).rows
        extended = matches.join(item_days.hint("merge"), "key").filter(
            col("last_day") > col("matched_day")
        )
        counts = (
            extended.groupBy("prefix", "item_number")
            .agg(count("*").alias("freq"))
            .filter(is_frequent)
        )
        decoded = counts.join(prefixes, "prefix").join(item_ids, "item_number")
        level = checkpoint(
            decoded.withColumns(
                {
                    "sequence": array_append("sequence", col("item")),
                    "number": monotonically_increasing_id(),
                }
            )
        )
        levels.append(level)
        sequence_ids = level.lookup(
            level.rows.select("prefix", "item_number", "number")
        )
        matches = extended.join(sequence_ids, ["prefix", "item_number"]).select(
            "key", col("number").alias("prefix"), next_day.alias("matched_day")
        )
    sequences = union_all(level.rows.select("sequence", "freq") for level in levels)
    return sequences.withColumn("support", ratio("freq", lit(key_count)))
