"""Jaccard set similarity search using MinHash locality-sensitive hashing (LSH)."""

import math
from collections.abc import Sequence
from fractions import Fraction
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bit_count,
    bit_or,
    bool_or,
    call_function,
    ceil,
    col,
    collect_set,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    log2,
    percentile_approx,
    pmod,
    row_number,
    sequence,
    sort_array,
    stack,
    struct,
    when,
    xxhash64,
)

from tillhouse.functions.ratios import Threshold, as_share, ratio, ratio_at_least
from tillhouse.operators.checkpoints import Checkpoint, checkpoint
from tillhouse.operators.joins import join_skewed, repeat_rows, union_all
from tillhouse.session import session_settings

BANDS_PER_ROW = 8
SETS_PER_TASK = 20_000

# Buckets with more sets than this are oversized and are excluded from the all-pairs comparison.
CROWD = 32

# Sets in oversized buckets join on item and size class, split into tiles of about this many postings per side.
TILE_SIDE = 50_000
CLASSES_PER_DOUBLING = 4

# Allow a join to reuse an existing partitioning on a subset of its join keys.
KEEP_PARTITIONS = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}

# Above this many items per 64-bit word, a bitmap is too saturated to filter. Wide bitmaps are sized for large sets.
ITEMS_PER_WORD = 32
MIN_WORDS, MAX_WORDS = 4, 32


def find_similar_sets(
    df: DataFrame,
    key: str,
    item: str,
    min_similarity: Threshold = 0.5,
    min_size: int = 1,
    recall: float = 0.98,
    hashes_per_band: int = 3,
) -> DataFrame:
    """Return at most one match per key: ``id``, ``other_id``, the ``shared`` item count and exact ``similarity``.

    A key's set is its distinct items. Keys with identical sets are matched directly, then deduplicated.
    The distinct sets are assigned to MinHash buckets (Broder, 1997), with enough bands for a pair exactly at
    ``min_similarity`` to share a bucket with probability ``recall``. This is the only approximation:
    every set that shares a bucket with a similar set gets a match, regardless of bucket size. More hashes
    per band keep buckets small across many millions of sets, at the cost of more bands.
    """
    threshold = as_share(min_similarity, "min_similarity")
    if not 0 < recall < 1:
        raise ValueError(f"recall must be above 0 and below 1, not {recall}")
    by_key = df.dropna(subset=[key, item]).groupBy(col(key).alias("id"))
    keyed_sets = by_key.agg(sort_array(collect_set(item)).alias("items")).withColumn(
        "size", F.size("items")
    )
    keyed_sets = checkpoint(keyed_sets.filter(col("size") >= min_size)).rows
    sets = checkpoint(
        keyed_sets.groupBy("items", "size").agg(
            F.min("id").alias("id"), F.max("id").alias("last_id")
        ),
        long_size=percentile_approx("size", 0.999),
    )

    band_count = compute_band_count(hashes_per_band, float(threshold), recall)
    word_count = math.ceil((sets.metrics["long_size"] or 0) / ITEMS_PER_WORD)
    words = [f"word_{n}" for n in range(min(MAX_WORDS, max(MIN_WORDS, word_count)))]
    entries = checkpoint(
        _build_lsh_buckets(
            _repartition_sets(sets.rows, sets.count), hashes_per_band, band_count, words
        )
    ).rows
    oversized_buckets = checkpoint(
        entries.groupBy("bucket").count().filter(col("count") > CROWD).drop("count")
    )
    # Repartition before renaming columns so that both sides of the self-join reuse the same shuffle.
    regular_entries = entries.join(
        oversized_buckets.lookup(), "bucket", "left_anti"
    ).repartition("bucket")
    bucket_pairs = regular_entries.join(
        _add_other_prefix(regular_entries), "bucket"
    ).filter(col("id") < col("other_id"))
    oversized_entries = entries.join(oversized_buckets.lookup(), "bucket")
    is_candidate = _passes_bitmap_filter(
        "size", ["bitmap"], threshold
    ) & _passes_bitmap_filter("size", words, threshold)
    candidates = bucket_pairs.unionByName(
        _with_bucket_representatives(oversized_entries, words)
    ).filter(is_candidate)
    matches = checkpoint(
        _select_best_matches(
            union_all(
                [
                    _match_identical_sets(keyed_sets, sets.rows),
                    _verified(candidates, sets.rows, threshold),
                ]
            )
        )
    ).rows
    if not oversized_buckets.count:
        return matches
    fallback_candidates = _search_oversized_buckets(
        oversized_entries, matches, sets, threshold, words
    )
    return _select_best_matches(
        matches.unionByName(_verified(fallback_candidates, sets.rows, threshold))
    )


def compute_band_count(hashes_per_band: int, similarity: float, recall: float) -> int:
    """Return the band count needed for a pair at ``similarity`` to share a bucket with probability ``recall``."""
    return (
        1
        if similarity == 1
        else math.ceil(math.log(1 - recall) / math.log(1 - similarity**hashes_per_band))
    )


def _select_best_matches(matches: DataFrame) -> DataFrame:
    best = F.max(struct("similarity", "other_id", "shared")).alias("best")
    return (
        matches.groupBy("id")
        .agg(best)
        .select("id", "best.other_id", "best.shared", "best.similarity")
    )


def _match_identical_sets(keyed_sets: DataFrame, sets: DataFrame) -> DataFrame:
    duplicate_sets = sets.filter(col("id") < col("last_id")).select(
        "items", col("id").alias("first_id"), "last_id"
    )
    other_id = when(col("id") == col("first_id"), col("last_id")).otherwise(
        col("first_id")
    )
    return join_skewed(keyed_sets, duplicate_sets, ["items"]).select(
        "id",
        other_id.alias("other_id"),
        col("size").cast("bigint").alias("shared"),
        lit(1.0).alias("similarity"),
    )


def _repartition_sets(sets: DataFrame, count: int) -> DataFrame:
    """Repartition up to ``count`` sets by ID so their items can be exploded and regrouped without another shuffle."""
    return sets.repartition(
        max(sets.sparkSession.sparkContext.defaultParallelism, count // SETS_PER_TASK),
        "id",
    )


def _build_lsh_buckets(
    sets: DataFrame, hashes_per_band: int, band_count: int, words: Sequence[str]
) -> DataFrame:
    """Return one row per set and band, with a 64-bit ``bitmap`` in which each item sets one bit.

    Sets too large for that bitmap also get a wide bitmap in the ``words`` columns, which are otherwise null.
    """

    def hash_band(band: int) -> Column:
        return xxhash64(
            *(
                F.min(xxhash64("seeded", lit(band * hashes_per_band + n)))
                for n in range(hashes_per_band)
            )
        )

    word_aggs = (
        when(col("size") > ITEMS_PER_WORD, bits).alias(name)
        for name, bits in _wide_bitmap_aggs(words).items()
    )
    return (
        sets.withColumn(
            "seed",
            explode(sequence(lit(1), lit(math.ceil(band_count / BANDS_PER_ROW)))),
        )
        .withColumn("item", explode("items"))
        .withColumns({"seeded": xxhash64("seed", "item"), **_bitmap_position(words)})
        .groupBy("id", "size", "seed")
        .agg(
            bit_or("bit").alias("bitmap"),
            *word_aggs,
            array(*map(hash_band, range(BANDS_PER_ROW))).alias("buckets"),
        )
        .select(explode("buckets").alias("bucket"), "id", "size", "bitmap", *words)
    )


def _bitmap_position(words: Sequence[str]) -> dict[str, Column]:
    """Return expressions for an item's ``bit`` mask and its ``word`` index in a wide bitmap."""
    return {
        "bit": call_function(
            "shiftleft", lit(1).cast("bigint"), pmod(F.hash("item"), lit(64))
        ),
        "word": pmod(xxhash64("item"), lit(len(words))),
    }


def _wide_bitmap_aggs(words: Sequence[str]) -> dict[str, Column]:
    return {
        name: bit_or(when(col("word") == n, col("bit")).otherwise(0))
        for n, name in enumerate(words)
    }


def _with_bucket_representatives(
    oversized_entries: DataFrame, words: Sequence[str]
) -> DataFrame:
    """Pair each set with the smallest set in its bucket, which is enough to match a bucket of near-duplicates."""
    representatives = oversized_entries.groupBy("bucket").agg(
        F.min(struct("size", "id", "bitmap", *words)).alias("leader")
    )
    return join_skewed(
        oversized_entries,
        _add_other_prefix(representatives.select("bucket", "leader.*")),
        ["bucket"],
    )


def _search_oversized_buckets(
    oversized_entries: DataFrame,
    matches: DataFrame,
    sets: Checkpoint,
    threshold: Fraction,
    words: Sequence[str],
) -> DataFrame:
    """Generate candidate pairs for unmatched sets in oversized buckets, using one join for all bands.

    Uses prefix filtering (Xiao, Wang, Lin and Yu, 2008): with items sorted by ascending frequency, the first
    item shared by two similar sets lies in both prefixes. The more their sizes differ, the earlier it must
    appear in the smaller set. Sets are joined only on a prefix item and the larger set's size class, which
    splits up buckets whose sets share only frequent items. This still produces far too many pairs to shuffle,
    so the bitmap filter prunes them within the join.
    """
    members = (
        oversized_entries.select("id")
        .distinct()
        .join(matches.select("id", "shared"), "id", "left")
    )
    members = members.select("id", col("shared").isNull().alias("seeks"))
    postings = checkpoint(_extract_prefix_items(members, sets, threshold, words)).rows
    grids = checkpoint(
        postings.groupBy("item")
        .agg(
            ceil(F.count("*") / TILE_SIDE).alias("blocks"),
            bool_or("seeks").alias("is_sought"),
        )
        .filter("is_sought")
    )
    tile_keys = ["item", "row", "column"]
    payload_cols = ["id", "size", "left", *words]

    def partition_by_tile(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        salted = df.join(grids.lookup(), "item").withColumn(
            salt_col, pmod(xxhash64("id"), "blocks")
        )
        return repeat_rows(salted, "blocks", replica_col).repartition(*tile_keys)

    size = col("size")
    join_keys = [*tile_keys, "size_class", "smaller_seeks"]
    max_match_size = floor(col("left") * float(1 + 1 / threshold) + 0.5) - size
    size_classes = explode(sequence(_size_class(size), _size_class(max_match_size)))
    smaller = partition_by_tile(
        postings.filter(max_match_size >= size), "row", "column"
    ).select(*tile_keys, size_classes, "seeks", *payload_cols)
    smaller_is_unmatched = explode(
        when(col("seeks"), lit([True, False])).otherwise(lit([True]))
    )
    larger = partition_by_tile(postings, "column", "row").select(
        *tile_keys, _size_class(size), smaller_is_unmatched, *payload_cols
    )
    pairs = smaller.toDF(*join_keys, *payload_cols).join(
        _add_other_prefix(larger.toDF(*join_keys, *payload_cols), join_keys).hint(
            "merge"
        ),
        join_keys,
    )
    candidates = pairs.filter(
        _passes_bitmap_filter("left", words, threshold) & (size <= col("other_size"))
    )
    with session_settings(postings.sparkSession, KEEP_PARTITIONS):
        return checkpoint(candidates.select("id", "other_id")).rows


def _size_class(size: Column) -> Column:
    return floor(log2(size) * CLASSES_PER_DOUBLING)


def _extract_prefix_items(
    members: DataFrame, sets: Checkpoint, threshold: Fraction, words: Sequence[str]
) -> DataFrame:
    """Return each member's prefix items: enough of its rarest items that the rest cannot meet the threshold alone.

    ``left`` counts the ``item`` and the more frequent items in its set, each of which sets one bit in ``words``.
    """
    item = explode("items").alias("item")
    item_counts = checkpoint(sets.rows.select(item).groupBy("item").count())
    items = _repartition_sets(
        sets.rows.join(members.hint("merge"), "id"), sets.count
    ).select("id", "size", "seeks", item)
    hashed_items = items.join(item_counts.lookup(), "item").withColumns(
        _bitmap_position(words)
    )
    freq_window = (
        Window.partitionBy("id")
        .orderBy(desc("count"), "item")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    window_exprs = {"left": row_number(), **_wide_bitmap_aggs(words)}
    ranked = hashed_items.withColumns(
        {name: expr.over(freq_window) for name, expr in window_exprs.items()}
    )
    return ranked.filter(ratio_at_least("left", "size", threshold)).select(
        *items.columns, *window_exprs
    )


def _add_other_prefix(
    entries: DataFrame, keys: Sequence[str] = ("bucket",)
) -> DataFrame:
    return entries.withColumnsRenamed(
        {column: f"other_{column}" for column in entries.columns if column not in keys}
    )


def _passes_bitmap_filter(
    count: str, words: Sequence[str], threshold: Fraction
) -> Column:
    """Return whether two sets can meet the threshold, assuming their overlap is among the ``count`` items in ``words``.

    Each bit that differs between the bitmaps implies an item found in only one set (Sandes, Teodoro and Melo,
    2020). This prunes nearly all pairs within the candidate join, before any items are fetched.
    """
    hamming_distance = reduce(
        add, (bit_count(col(word).bitwiseXOR(col(f"other_{word}"))) for word in words)
    )
    item_count = col(count)
    other_count = col(f"other_{count}")
    twice_max_overlap = (
        item_count
        + other_count
        - greatest(hamming_distance, F.abs(item_count - other_count))
    )
    twice_required_overlap = float(2 * threshold / (1 + threshold)) * (
        col("size") + col("other_size")
    )
    # The tolerance prevents floating-point error from rejecting a pair exactly at the threshold.
    return (twice_max_overlap + 0.01 >= twice_required_overlap) & (
        col("id") != col("other_id")
    )


def _verified(pairs: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the ID pairs whose exact Jaccard similarity meets the threshold, in both directions."""
    ordered_ids = least("id", "other_id").alias("low"), greatest(
        "id", "other_id"
    ).alias("high")
    candidates = pairs.select(*ordered_ids).distinct()
    for side in ("low", "high"):
        candidates = candidates.join(
            sets.select(col("id").alias(side), col("items").alias(f"{side}_items")),
            side,
        )
    overlaps = candidates.withColumn(
        "shared", F.size(array_intersect("low_items", "high_items")).cast("bigint")
    )
    union_size = F.size("low_items") + F.size("high_items") - col("shared")
    return overlaps.filter(ratio_at_least("shared", union_size, threshold)).select(
        stack(lit(2), "low", "high", "high", "low").alias("id", "other_id"),
        "shared",
        ratio("shared", union_size).alias("similarity"),
    )
