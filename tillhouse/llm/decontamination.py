"""Detect benchmark contamination in training documents, tolerating word substitutions.

A spaced seed hashes the words at the 1 positions of a fixed mask and ignores those at the 0 positions (Ma,
Tromp and Li, 2002). A small set of masks guarantees an intact seed in every qualifying overlap, even when
no contiguous n-gram with as many words matches. Seed matches are only candidates and are verified against
the surrounding words. The implementation uses only native Spark functions.
"""

import json
from collections.abc import Iterator, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_max,
    array_min,
    array_repeat,
    bit_or,
    broadcast,
    coalesce,
    col,
    concat,
    element_at,
    explode,
    explode_outer,
    expr,
    from_json,
    get,
    inline,
    least,
    lit,
    pmod,
    rank,
    regexp_extract_all,
    sequence,
    size,
    stack,
    struct,
    transform,
    upper,
    when,
    xxhash64,
)

from tillhouse.llm.corpus import (
    keyed_rows,
    keyed_texts,
    row_key,
    checkpoint_corpus,
    sanitized_text,
)
from tillhouse.operators.checkpoints import Checkpoint
from tillhouse.operators.joins import join_skewed

# For any 2 substitutions in 13 words, one of these masks can be placed so that its 1 positions avoid both.
SEED_MASKS = ("1101111", "110100111")

# Maximum number of 64-bit cells in the Bloom filter of benchmark seeds, regardless of benchmark size.
BLOOM_FILTER_CELLS = 2**21


def find_overlaps(
    documents: DataFrame,
    benchmark: DataFrame,
    min_words: int = 13,
    max_substitutions: int = 2,
    masks: Sequence[str] = SEED_MASKS,
    crowded_seed: int = 256,
    every_item: bool = True,
) -> DataFrame:
    """Find benchmark spans of at least ``min_words`` words in documents, allowing up to ``max_substitutions``.

    ``benchmark`` must have ``item_id`` and ``text``. Words are runs of letters and digits, compared
    case-insensitively. Items shorter than ``min_words`` must match in full, with only as many substitutions as
    the masks are guaranteed to tolerate at that length. Items shorter than every mask never match, since a
    match would be indistinguishable from chance.

    Returns one row per overlapping alignment of a document and an item: the document's ``key``, ``item_id``,
    ``doc_word`` and ``item_word`` (the zero-based index of the first matching word in each) and ``n_words``
    (the span length through the last matching word). Seeds include their context words, so documents are
    scanned once and never shuffled.

    A seed that occurs more than ``crowded_seed`` times in the benchmark, for example in a question template, is
    a hot key: every document containing it would join to all of those items. Hot seeds are extended until a seed
    match alone proves an overlap, so a document joins only to items that share the extended seed. No document or
    item is missed.

    Set ``every_item=False`` if only the lowest item id per document is needed. Only the item with the lowest id
    is then kept for each extended seed.
    """
    tolerances = [
        _guaranteed_substitutions(masks, length, max_substitutions)
        for length in range(min_words + 1)
    ]
    if tolerances[-1] < max_substitutions:
        raise ValueError(
            f"The masks would miss some overlaps of {min_words} words with {max_substitutions} replaced"
        )
    items = (
        benchmark.select("item_id", _words())
        .distinct()
        .withColumn("size", size("words"))
    )
    item_seeds = checkpoint_corpus(_extract_seeds(items, masks, min_words))
    doc_seeds = _extract_seeds(
        documents.select(row_key().alias("key"), _words()),
        masks,
        min_words,
        among=item_seeds.rows,
    )

    hot_seeds = checkpoint_corpus(
        item_seeds.rows.groupBy("seed").count().filter(col("count") > crowded_seed)
    )
    if hot_seeds.count:
        extensions = _seed_extensions(masks, tolerances)
        valid_extensions = F.filter(
            extensions, lambda extension: _fits_in_item(extension, min_words)
        )
        item_rank = rank().over(
            Window.partitionBy("seed").orderBy(when(col("is_crowded"), col("item_id")))
        )
        extended = _extend_hot_seeds(item_seeds.rows, hot_seeds, valid_extensions)
        item_seeds = checkpoint_corpus(
            extended
            if every_item
            else extended.withColumn("rank", item_rank).filter("rank = 1")
        )
        doc_seeds = _extend_hot_seeds(doc_seeds, hot_seeds, extensions)

    postings = item_seeds.rows.select(
        "seed",
        "item_id",
        "size",
        col("position").alias("item_position"),
        col("context").alias("item_context"),
    )
    if hot_seeds.count and every_item:
        candidates = _join_seed_groups(doc_seeds, postings)
    else:
        candidates = doc_seeds.join(item_seeds.lookup(postings), "seed")
    verified = _verify(candidates, tolerances)
    alignments = verified.groupBy("key", "item_id", "shift").agg(
        F.min("first_word").alias("doc_word"),
        (F.max("last_word") - F.min("first_word") + 1).alias("n_words"),
    )
    item_word = (col("doc_word") - col("shift")).alias("item_word")
    return alignments.select("key", "item_id", "doc_word", item_word, "n_words")


def flag_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Return ``doc_id`` and a ``contaminated`` flag for every row, based on ``find_overlaps``.

    Contaminated rows also include the lowest overlapping ``item_id``, with ``doc_word`` and ``n_words`` of the
    longest overlap with that item. Ties are broken by earliest position.

    Null and empty texts in either table never match, and an empty benchmark flags no documents. Each row is
    evaluated on its own text, even if ids are null or duplicated; a null item id sorts first. Texts may have any
    length, other columns are ignored, and empty input produces an empty result.
    """
    sort_key = struct(
        "item_id", (-col("n_words")).alias("shortness"), "doc_word", "n_words"
    )
    overlaps = find_overlaps(documents, benchmark, every_item=False, **options)
    best_overlaps = checkpoint_corpus(
        overlaps.groupBy("key").agg(F.min(sort_key).alias("first"))
    )
    contaminated = col("first").isNotNull().alias("contaminated")
    joined = keyed_texts(documents).join(best_overlaps.lookup(), "key", "left")
    return joined.select(
        "key.doc_id", contaminated, "first.item_id", "first.doc_word", "first.n_words"
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Drop the rows that ``flag_contaminated`` would flag, preserving all columns."""
    flagged_keys = checkpoint_corpus(
        find_overlaps(documents, benchmark, every_item=False, **options)
        .select("key")
        .distinct()
    )
    return (
        keyed_rows(documents)
        .join(flagged_keys.lookup(), "key", "left_anti")
        .select("row.*")
    )


def _guaranteed_substitutions(
    masks: Sequence[str], length: int, max_substitutions: int
) -> int:
    """Return how many substitutions in ``length`` words always leave a seed intact, or -1 if no mask fits."""
    placements = [
        {shift + offset for offset in _offsets(mask)}
        for mask in masks
        for shift in range(length - len(mask) + 1)
    ]
    for count in range(max_substitutions + 1):
        for substituted in combinations(range(length), count):
            if not any(placement.isdisjoint(substituted) for placement in placements):
                return count - 1
    return max_substitutions


def _offsets(mask: str) -> list[int]:
    return [offset for offset, bit in enumerate(mask) if bit == "1"]


def _words() -> Column:
    # Use upper case, since lowercasing would not make the German sharp s (U+00DF) match "SS".
    return regexp_extract_all(
        upper(sanitized_text()), lit(r"[\p{L}\p{N}\p{M}]+"), 0
    ).alias("words")


def _extract_seeds(
    df: DataFrame, masks: Sequence[str], radius: int, among: DataFrame | None = None
) -> DataFrame:
    """Explode ``words`` into one ``seed`` row for each ``mask`` and each ``position`` where it fits.

    ``context`` holds the ``radius`` words before that position and the ``radius`` words starting at it. If
    ``among`` is given, a Bloom filter drops seeds that are definitely not in it.
    """
    other_cols = [name for name in df.columns if name != "words"]
    position = col("position")

    def hash_seed(mask: str) -> Column:
        word_hashes = (get("hashes", position + offset) for offset in _offsets(mask))
        return when(
            position + len(mask) <= size("hashes"),
            xxhash64(lit(int(mask, 2)), *word_hashes),
        )

    padded = concat(array_repeat(lit(""), radius), "words").alias("padded")
    stack_args = (
        column for i, mask in enumerate(masks) for column in (lit(i), hash_seed(mask))
    )
    seeds = (
        df.select(
            *other_cols,
            padded,
            transform("words", lambda word: xxhash64(word)).alias("hashes"),
        )
        .withColumn("position", explode_outer(sequence(lit(0), size("hashes"))))
        .select("*", stack(lit(len(masks)), *stack_args).alias("mask", "seed"))
        .filter(col("seed").isNotNull())
    )
    filtered = seeds if among is None else _bloom_filter_seeds(seeds, among)
    return filtered.withColumn(
        "context", F.slice("padded", position + 1, 2 * radius)
    ).drop("padded", "hashes")


def _seed_extensions(masks: Sequence[str], tolerances: Sequence[int]) -> Column:
    """Return every possible extension of a seed's mask to a full overlap.

    Each extension has ``first`` (its start offset relative to the seed), ``length`` and ``places`` (the
    indices in the seed's context of the additional words that must match).
    """
    radius = len(tolerances) - 1

    def iter_extensions(mask: str) -> Iterator[dict]:
        for length in range(len(mask), radius + 1):
            for start in range(len(mask) - length, 1):
                extra_indices = [
                    radius + offset
                    for offset in range(start, start + length)
                    if offset not in _offsets(mask)
                ]
                for match_indices in combinations(
                    extra_indices, max(0, len(extra_indices) - tolerances[length])
                ):
                    yield {"first": start, "length": length, "places": match_indices}

    by_mask = lit(json.dumps([list(iter_extensions(mask)) for mask in masks]))
    return get(
        from_json(
            by_mask, "array<array<struct<first: int, length: int, places: array<int>>>>"
        ),
        "mask",
    )


def _fits_in_item(extension: Column, min_words: int) -> Column:
    start = col("position") + extension["first"]
    return (extension["length"] == least("size", lit(min_words))) & start.between(
        0, col("size") - extension["length"]
    )


def _extend_hot_seeds(
    seeds: DataFrame, hot_seeds: Checkpoint, extensions: Column
) -> DataFrame:
    """Flag hot seeds as ``is_crowded`` and replace each with one extended seed per entry in ``extensions``."""

    def extend_seed(extension: Column) -> Column:
        return xxhash64(
            "seed",
            extension,
            transform(extension["places"], lambda i: get("context", i)),
        )

    flagged = seeds.join(hot_seeds.lookup(), "seed", "left").withColumn(
        "is_crowded", col("count").isNotNull()
    )
    replacements = when(
        col("is_crowded"), transform(extensions, extend_seed)
    ).otherwise(array("seed"))
    return flagged.withColumn("seed", explode(replacements))


def _join_seed_groups(seeds: DataFrame, postings: DataFrame) -> DataFrame:
    """Join ``seeds`` to their benchmark ``postings``, once per group of seeds with identical posting lists.

    A shared passage produces dozens of extended seeds, each of which would otherwise join to the same items.
    """
    posting_hash = xxhash64(*postings.drop("seed").columns).cast("decimal(38, 0)")
    groups = checkpoint_corpus(
        postings.groupBy("seed").agg(xxhash64(F.sum(posting_hash)).alias("group"))
    )
    group_postings = checkpoint_corpus(
        join_skewed(postings, groups.lookup(), ["seed"]).drop("seed").distinct()
    )
    doc_groups = (
        seeds.join(groups.lookup(), "seed")
        .select("key", "position", "context", "group")
        .distinct()
    )
    return doc_groups.join(group_postings.lookup(), "group")


def _bloom_filter_seeds(seeds: DataFrame, item_seeds: DataFrame) -> DataFrame:
    """Apply a fixed-size Bloom filter to drop nearly all seeds absent from the benchmark before any shuffle."""
    cell = pmod("seed", lit(BLOOM_FILTER_CELLS)).alias("cell")
    bits = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))"
            for shift in (34, 40, 46, 52)
        )
    )
    bloom_filter = item_seeds.groupBy(cell).agg(bit_or(bits).alias("bits"))
    filtered = (
        seeds.select("*", cell)
        .join(broadcast(bloom_filter), "cell")
        .filter(col("bits").bitwiseAND(bits) == bits)
    )
    return filtered.select(*seeds.columns)


def _verify(candidates: DataFrame, tolerances: Sequence[int]) -> DataFrame:
    """Return the verified overlaps for each candidate, with ``first_word`` and ``last_word`` bounded by the context."""
    radius = len(tolerances) - 1
    # Both contexts have words in [start, end). Breaks are mismatch positions plus a sentinel at each end.
    start = radius - least(lit(radius), "position", "item_position")
    end = least(size("context"), size("item_context"))
    mismatches = F.filter(
        sequence(start, end - 1), lambda i: get("context", i) != get("item_context", i)
    )
    compared = candidates.withColumn(
        "breaks", concat(array(start - 1), mismatches, array(end))
    )

    min_length = least(lit(radius), "size")
    spans = _match_spans(col("breaks"), get(lit(list(tolerances)), min_length))
    overlaps = compared.select(
        "*", inline(F.filter(spans, lambda span: span["n_words"] >= min_length))
    )
    match_indices = array_except(
        sequence("offset", col("offset") + col("n_words") - 1), "breaks"
    )
    return overlaps.withColumn("equal", match_indices).select(
        "key",
        "item_id",
        (col("position") - col("item_position")).alias("shift"),
        (col("position") - radius + array_min("equal")).alias("first_word"),
        (col("position") - radius + array_max("equal")).alias("last_word"),
    )


def _match_spans(breaks: Column, max_mismatches: Column) -> Column:
    """Return ``n_words`` and ``offset`` of the longest span after each break, allowing up to ``max_mismatches``."""

    def build_span(position: Column, index: Column) -> Column:
        end = coalesce(get(breaks, index + max_mismatches + 1), element_at(breaks, -1))
        return struct(
            (end - position - 1).alias("n_words"), (position + 1).alias("offset")
        )

    return transform(breaks, build_span)
