"""Mine maximal frequent itemsets (those with no frequent superset) without enumerating their subsets.

The search visits only closed itemsets, each once (Uno, Kiyomi and Arimura, 2004). A node represents the
baskets that contain a ``prefix``. Items common to all those baskets are added to form its closure. If one of
them sorts before the last chosen item, the node is pruned because another branch covers it. If all later items
are frequent together, look-ahead pruning adds them in one step (Bayardo, 1998). All nodes at the same depth
are processed in one pass.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    forall,
    lit,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from tillhouse.functions.itemsets import is_subset
from tillhouse.functions.ratios import Threshold, as_share, ratio
from tillhouse.operators.checkpoints import Checkpoint, checkpoint
from tillhouse.operators.itemsets import build_basket_patterns
from tillhouse.operators.joins import join_skewed, union_all


def maximal_itemsets(
    baskets: DataFrame, min_support: Threshold = 0.2, min_count: int = 1
) -> DataFrame:
    """Return ``items``, ``freq`` and ``support`` of the maximal itemsets meeting ``min_support`` and ``min_count``."""
    support_threshold = as_share(min_support, "min_support")
    patterns = build_basket_patterns(baskets)
    basket_count = patterns.metrics["baskets"]
    min_freq = max(min_count, math.ceil(support_threshold * basket_count))

    projected = patterns.rows.select(
        F.slice("items", 1, 0).alias("prefix"), col("items").alias("rest"), "weight"
    )
    mined = []
    while True:
        nodes = checkpoint(
            _compute_node_closures(projected, min_freq),
            branching=count_if(size("later") > 0),
        )
        mined.append(nodes.rows.filter((size("open") == 0) & (size("items") > 0)))
        if not nodes.metrics["branching"]:
            return union_all(mined).select(
                "items", "freq", ratio("freq", lit(basket_count)).alias("support")
            )
        projected = _expand_nodes(projected, nodes, min_freq)


def _compute_node_closures(projected: DataFrame, min_freq: int) -> DataFrame:
    """Compute each node's closed itemset (``items``), its ``freq`` and its frequent extensions (``open``).

    ``later`` holds the extensions that sort after the last prefix item.
    """

    def is_after_prefix(item: Column) -> Column:
        return coalesce(item > try_element_at("prefix", lit(-1)), lit(True))

    # Append a null sentinel item to count the node's own baskets.
    occurrences = projected.withColumn(
        "item", explode(concat("rest", array(lit(None))))
    )
    counts = (
        occurrences.groupBy("prefix", "item")
        .agg(F.sum("weight").alias("freq"))
        .filter(col("freq") >= min_freq)
    )
    extension = when(col("item").isNotNull(), struct("item", "freq"))
    nodes = counts.groupBy("prefix").agg(
        F.max("freq").alias("freq"), collect_list(extension).alias("extensions")
    )

    closure_items = F.filter("extensions", lambda entry: entry["freq"] == col("freq"))[
        "item"
    ]
    candidate_items = sort_array(array_except("extensions.item", closure_items))
    return nodes.filter(forall(closure_items, is_after_prefix)).select(
        "prefix",
        "freq",
        sort_array(concat("prefix", closure_items)).alias("items"),
        candidate_items.alias("open"),
        F.filter(candidate_items, is_after_prefix).alias("later"),
    )


def _expand_nodes(projected: DataFrame, nodes: Checkpoint, min_freq: int) -> DataFrame:
    """Build the next depth's rows: one branch per later item, or a single branch if they are frequent together."""
    branching_nodes = nodes.lookup(nodes.rows.filter(size("later") > 0))
    pruned = projected.join(branching_nodes, "prefix").withColumn(
        "rest", array_intersect("rest", "open")
    )
    merged = checkpoint(
        pruned.groupBy("prefix", "rest").agg(F.sum("weight").alias("weight"))
    ).rows
    members = merged.join(branching_nodes, "prefix")

    contains_tail = is_subset("later", "rest")
    tail_counts = (
        members.filter(contains_tail)
        .groupBy("prefix")
        .agg(F.sum("weight").alias("together"))
    )
    lookahead_step = when(contains_tail, array("later"))
    single_steps = transform(array_intersect("rest", "later"), lambda item: array(item))
    steps = when(col("together") >= min_freq, lookahead_step).otherwise(single_steps)
    expanded = join_skewed(
        members, nodes.lookup(tail_counts), ["prefix"], "left"
    ).withColumn("step", explode(steps))
    rest = array_except("rest", "step").alias("rest")
    return expanded.select(concat("items", "step").alias("prefix"), rest, "weight")
