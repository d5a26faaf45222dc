"""Exact basket co-occurrence counts for item pairs, scaling to many items and baskets of any size.

Generating all pairs in a basket is only cheap for short baskets, where it multiplies the row count by a
small constant. Long baskets are therefore deferred and only probed for candidate pairs found elsewhere.
No pair is missed as long as an item's deferred baskets are too few to reach the count threshold on their
own, so each item defers its longest baskets up to half of that threshold. Only items sold mostly in long
baskets need pairs generated from some of them, and that work is spread across tasks by salting.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    greatest,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    size,
    stack,
    struct,
    when,
    xxhash64,
)

from tillhouse.functions.ratios import Threshold, as_fraction, min_count_for_share
from tillhouse.operators.checkpoints import checkpoint
from tillhouse.operators.itemsets import build_basket_patterns, collect_baskets
from tillhouse.operators.ranking import top_per_group
from tillhouse.operators.rules import with_rule_ratios

# Maximum items in a short basket. Baskets with more than GIANT_BASKET lines are never collected into an array.
SHORT_BASKET = 32
GIANT_BASKET = 10_000
ITEMS_PER_SALT = 256

PAIR = ("antecedent", "consequent")


class PairCounter:
    """Counts item pairs in the baskets formed by grouping ``lines`` by ``key``.

    Pairs are returned as association rules between single items: ``antecedent``, ``consequent``, the four
    rule counts, ``support``, ``confidence`` and ``lift``.
    """

    def __init__(self, lines: DataFrame, key: str, item: str):
        lines = lines.select(key, item).toDF("basket", "item").dropna(subset="basket")
        sizes = lines.groupBy("basket").agg(F.count("*").alias("size"))
        # Giant baskets get negative pattern ids to avoid collisions with the other patterns.
        pattern_columns = {
            "pattern": -1 - monotonically_increasing_id(),
            "weight": lit(1),
        }
        self._giants = checkpoint(
            sizes.filter(col("size") > GIANT_BASKET).withColumns(pattern_columns)
        )
        regular_lines = lines.join(self._giants.lookup(), "basket", "left_anti")
        patterns = build_basket_patterns(
            collect_baskets(regular_lines, "basket", "item")
        )

        self.basket_count: int = patterns.metrics["baskets"] + self._giants.count
        self._patterns = patterns.rows.withColumn("size", size("items"))
        self._members = self._patterns.select(
            "pattern", "weight", "size", explode("items").alias("item")
        )
        if self._giants.count:
            giant_members = (
                lines.dropna()
                .join(self._giants.lookup(), "basket")
                .drop("basket")
                .distinct()
            )
            self._members = self._members.unionByName(checkpoint(giant_members).rows)
        self._items = checkpoint(self._profile_items())

    def items(self) -> DataFrame:
        """Return each ``item`` with ``item_freq``, the number of baskets that contain it."""
        return self._items.rows.select("item", "item_freq")

    def frequent_pairs(
        self,
        min_count: int = 2,
        min_support: Threshold = 0,
        min_confidence: Threshold = 0,
    ) -> DataFrame:
        """Return the ordered pairs that meet all three thresholds."""
        min_freq = max(
            min_count, math.ceil(as_fraction(min_support) * self.basket_count)
        )
        min_pair_freq = greatest(
            lit(min_freq), min_count_for_share("item_freq", min_confidence)
        )
        eligible = self._items.rows.filter(col("item_freq") >= min_freq).withColumn(
            "needed", min_pair_freq
        )
        return self._as_rules(
            self._complete_counts(self._short_counts(eligible), eligible)
        )

    def top_partners(self, limit: int) -> DataFrame:
        """Return each item's top ``limit`` co-occurring items, ranked by ``position``; ties go to the lowest item."""
        eligible = self._items.rows.filter(col("item_freq") >= 2)
        short_counts = checkpoint(self._short_counts(eligible)).rows
        order_by = [desc("freq"), "consequent"]

        # Long baskets can only increase counts, so the short-basket count at rank `limit` is a lower bound.
        cutoff_pairs = top_per_group(
            short_counts, ["antecedent"], order_by, limit
        ).filter(col("position") == limit)
        lower_bounds = cutoff_pairs.select(
            col("antecedent").alias("item"), col("freq").alias("floor")
        )
        eligible = eligible.join(lower_bounds, "item", "left").withColumn(
            "needed", greatest("floor", lit(2))
        )
        repeated_pairs = self._complete_counts(short_counts, eligible)

        # Fill any remaining ranks with pairs that occur once. Among those, only the lowest items of
        # each basket can win the tie-break.
        resolved_items = lower_bounds.filter(col("floor") >= 2).select("item")
        fallback_pairs = (
            self._lowest_of_basket(limit + 1)
            .join(self._items.lookup(resolved_items), "item", "left_anti")
            .select(
                col("item").alias("antecedent"),
                explode("lowest").alias("consequent"),
                lit(1).alias("freq"),
            )
            .filter(col("antecedent") != col("consequent"))
        )
        candidates = (
            repeated_pairs.unionByName(fallback_pairs)
            .groupBy(*PAIR)
            .agg(F.max("freq").alias("freq"))
        )
        return self._as_rules(
            top_per_group(candidates, ["antecedent"], order_by, limit)
        )

    def _lowest_of_basket(self, count: int) -> DataFrame:
        """Return each ``item`` of each basket, with that basket's ``count`` smallest items as ``lowest``."""
        lowest = self._patterns.withColumn("lowest", F.slice("items", 1, count))
        members = lowest.select(explode("items").alias("item"), "lowest")
        if not self._giants.count:
            return members
        giant_members = self._members.filter(col("pattern") < 0)
        first_items = top_per_group(giant_members, ["pattern"], ["item"], count)
        lowest = self._giants.lookup(
            first_items.groupBy("pattern").agg(collect_list("item").alias("lowest"))
        )
        return members.unionByName(
            giant_members.join(lowest, "pattern").select("item", "lowest")
        )

    def _profile_items(self) -> DataFrame:
        """Compute each item's frequency and, per long size class, its basket count in that class or above."""
        class_counts = self._members.groupBy("item", _size_class()).agg(
            F.sum("weight").alias("weight")
        )
        cumulative_count = F.sum("weight").over(
            Window.partitionBy("item").orderBy(desc("size_class"))
        )
        long_class = when(col("size_class") > 0, struct("baskets", "size_class"))
        return (
            class_counts.withColumn("baskets", cumulative_count)
            .groupBy("item")
            .agg(
                F.max("baskets").alias("item_freq"),
                collect_list(long_class).alias("long_classes"),
            )
        )

    def _short_counts(self, eligible: DataFrame) -> DataFrame:
        """Count pairs of ``eligible`` items in short baskets once, then emit each pair in both directions.

        Baskets are filtered to the eligible items first, so no other pairs are generated.
        """
        members = self._members.filter(col("size").between(2, SHORT_BASKET))
        pruned = members.join(
            self._items.lookup(eligible.select("item")), "item", "left_semi"
        )
        baskets = (
            pruned.repartition("pattern")
            .groupBy("pattern", "weight")
            .agg(collect_list("item").alias("items"))
        )
        pairs = baskets.withColumn("low", explode("items")).withColumn(
            "high", explode("items")
        )
        counts = (
            pairs.filter(col("low") < col("high"))
            .groupBy("low", "high")
            .agg(F.sum("weight").alias("freq"))
        )
        return counts.select(
            stack(lit(2), "low", "high", "high", "low").alias(*PAIR), "freq"
        )

    def _complete_counts(
        self, short_counts: DataFrame, eligible: DataFrame
    ) -> DataFrame:
        """Return exact counts for the ordered pairs that meet their antecedent's ``needed`` threshold."""
        deferrable_classes = F.filter(
            "long_classes", lambda entry: entry.baskets * 2 <= col("needed")
        )
        deferral_cutoff = array_max(deferrable_classes)
        thresholds = checkpoint(
            eligible.select(
                col("item").alias("antecedent"),
                "needed",
                coalesce(deferral_cutoff.baskets, lit(0)).alias("aside_baskets"),
                deferral_cutoff.size_class.alias("aside_class"),
            )
        )
        long_antecedents = self._members.filter(
            col("size") > SHORT_BASKET
        ).withColumnRenamed("item", "antecedent")
        long_members = long_antecedents.join(thresholds.lookup(), "antecedent")
        is_deferred = coalesce(_size_class() >= col("aside_class"), lit(False))
        consequents = long_members.select(
            "pattern", col("antecedent").alias("consequent")
        )

        subtotals = short_counts.unionByName(
            _find_long_basket_partners(long_members.filter(~is_deferred), consequents)
        )
        candidates = checkpoint(
            subtotals.groupBy(*PAIR)
            .agg(F.sum("freq").alias("freq"))
            .join(thresholds.lookup(), "antecedent")
            .filter(col("freq") + col("aside_baskets") >= col("needed"))
            .select(*PAIR, "needed", "freq")
        )
        deferred_counts = (
            long_members.filter(is_deferred)
            .select("antecedent", "pattern", col("weight").alias("freq"))
            .join(candidates.lookup(candidates.rows.drop("freq")), "antecedent")
            .join(consequents, ["pattern", "consequent"], "left_semi")
            .drop("pattern")
        )
        totals = (
            candidates.rows.unionByName(deferred_counts)
            .groupBy(*PAIR, "needed")
            .agg(F.sum("freq").alias("freq"))
        )
        return totals.filter(col("freq") >= col("needed")).drop("needed")

    def _as_rules(self, pairs: DataFrame) -> DataFrame:
        for side in PAIR:
            counts = self.items().toDF(side, f"{side}_freq")
            pairs = pairs.join(self._items.lookup(counts), side)
        return with_rule_ratios(
            pairs.withColumn("baskets", lit(self.basket_count).cast("bigint"))
        )


def _size_class() -> Column:
    """Return the basket size class: 0 for short baskets, otherwise ``ceil(log2(size))``."""
    return (
        when(col("size") > SHORT_BASKET, ceil(log2("size")))
        .otherwise(0)
        .alias("size_class")
    )


def _find_long_basket_partners(
    antecedents: DataFrame, consequents: DataFrame
) -> DataFrame:
    """Generate pairs from long baskets that cannot be deferred. Salting spreads each basket across tasks."""
    salt = pmod(xxhash64("antecedent"), ceil(col("size") / ITEMS_PER_SALT)).alias(
        "salt"
    )
    salted = antecedents.select(
        "pattern", salt, "antecedent", col("weight").alias("freq")
    )
    replicated = consequents.join(
        salted.select("pattern", "salt").distinct(), "pattern"
    )
    pairs = salted.join(replicated.hint("merge"), ["pattern", "salt"])
    return pairs.filter(col("antecedent") != col("consequent")).select(*PAIR, "freq")
