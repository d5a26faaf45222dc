"""Mix sources to target weights by sampling whole documents with pivotal rounding.

All documents in a source have the same expected number of copies, which is usually fractional. Rounding
each independently would let the source's total drift from its target. Pivotal rounding
(Deville and Tillé, 1998) combines the fractional allocations of two documents, measured in words, and
randomly rounds one up or down, preserving both their expected values and their sum. The remainder is paired
with the remainder of another pair, and so on in a tree reduction. Only built-in Spark functions are used.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tillhouse.llm.corpus import keyed_rows, row_key, checkpoint_corpus, sanitized_text
from tillhouse.operators.joins import (
    join_group_summary,
    join_groups,
    repeat_rows,
    union_all,
)
from tillhouse.operators.ranking import with_running_totals

Weights = Mapping[str | None, float] | Sequence[float]

WORD = r"[^\x20\x09-\x0D]+"

# Documents above this fraction of their source's words are rounded first, so the rest can offset the rounding error.
LONG_SHARE = 0.02


def plan_mix(documents: DataFrame, weights: Weights, **options) -> DataFrame:
    """Return the allocation from ``allocate_copies`` for every input row.

    The result has ``doc_id``, ``size`` in words, ``source`` with its ``source_size`` and ``target``,
    ``copies`` and ``taken``, the number of words sampled.
    """
    allocations = repeat_rows(
        allocate_copies(documents, weights, **options), "n_rows", "repeat"
    )
    copies = call_function("div", col("copies") + col("repeat"), col("n_rows"))
    sampled_words = (copies * col("size")).alias("taken")
    return allocations.select(
        "key.doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "key.source",
        copies.alias("copies"),
    )


def mix_sources(documents: DataFrame, weights: Weights, **options) -> DataFrame:
    """Build the mixed corpus by repeating each row, with all its columns, according to ``allocate_copies``."""
    allocations = allocate_copies(documents, weights, **options).select("key", "copies")
    keyed_df = keyed_rows(documents).withColumn(
        "key", _with_source(col("key"), col("row.source"))
    )
    # Copies are allocated per key, so keep one representative row for each.
    deduplicated = keyed_df.join(allocations, "key").dropDuplicates(["key"])
    return repeat_rows(deduplicated, "copies", "copy").select("row.*")


def allocate_copies(
    documents: DataFrame,
    weights: Weights,
    budget: float = 1.5,
    max_copies: int = 2,
    seed: int = 0,
    fan_in: int = 512,
) -> DataFrame:
    """Allocate ``budget`` times the corpus word count across sources, rounded to whole document copies.

    ``weights`` is either a mapping from source name to weight (0 for missing sources) or a list that is
    cycled over the sources in code-point order. Each target is capped at ``max_copies`` times the source's
    size, and the excess is redistributed by weight. A source's sampled word count is within half a document
    of its target. The result is deterministic for a given ``seed``, regardless of partitioning. Each node of
    the rounding tree holds about ``fan_in`` documents.

    A null source is treated as a separate source and sorts last. Null text has no words, and documents with
    no words are never sampled. Null ids are treated like any other id. Rows with the same id, source and text
    are grouped under one ``key``, with their count in ``n_rows`` and their total ``copies``. Texts can be any
    length, other columns are ignored, and empty input returns an empty result.
    """
    if budget < 0 or max_copies < 1 or fan_in < 2:
        raise ValueError(
            "budget must be at least 0, max_copies at least 1 and fan_in at least 2"
        )
    word_count = regexp_count(sanitized_text(), lit(WORD)).cast("long").alias("size")
    doc_sizes = documents.select(
        _with_source(row_key(), col("source")).alias("key"), word_count
    )
    unique_docs = checkpoint_corpus(
        doc_sizes.groupBy("key", "size").agg(count("*").alias("n_rows"))
    ).rows.select("*", "key.source")

    source_aggs = F.sum(col("size") * col("n_rows")).alias("source_size"), ceil(
        count("*") / fan_in
    ).alias("leaves")
    weighted = _with_weights(unique_docs.groupBy("source").agg(*source_aggs), weights)
    sources = checkpoint_corpus(
        _with_targets(weighted, budget, max_copies), most_leaves=F.max("leaves")
    )

    rate = when(col("size") > 0, col("target") / col("source_size")).otherwise(0.0)
    docs_with_targets = join_groups(unique_docs, sources.lookup(), ["source"])
    is_long = col("size") > LONG_SHARE * col("source_size")
    long_docs = checkpoint_corpus(
        _with_copies(
            docs_with_targets.filter(is_long).withColumn("leaves", lit(1)),
            rate,
            1,
            fan_in,
            seed,
        )
    )

    long_totals = long_docs.rows.groupBy("key.source").agg(
        F.sum(col("size") * col("n_rows")).alias("long_size"),
        F.sum(col("size") * col("copies")).alias("long_taken"),
    )
    short_docs = join_groups(
        docs_with_targets.filter(~is_long),
        long_docs.lookup(long_totals),
        ["source"],
        "left",
    )
    adjusted_rate = try_divide(
        col("target") - col("long_taken"), col("source_size") - col("long_size")
    )
    short_rate = greatest(floor(rate), least(ceil(rate), coalesce(adjusted_rate, rate)))
    return long_docs.rows.unionByName(
        _with_copies(
            short_docs, short_rate, sources.metrics["most_leaves"] or 1, fan_in, seed
        )
    )


def _with_copies(
    documents: DataFrame, rate: Column, max_leaves: int, fan_in: int, seed: int
) -> DataFrame:
    """Convert the sampling ``rate`` to integer ``copies`` per row, using a tree with ``leaves`` leaves per source."""
    documents = documents.withColumn("due", col("n_rows") * rate)
    fractional = documents.filter(col("due") % 1 > 0).select(
        "key",
        "size",
        (col("due") % 1 * col("size")).alias("mass"),
        pmod(xxhash64("key", lit(seed)), "leaves").alias("node"),
    )
    rounded_up = _pivotal_round(fractional, max_leaves, fan_in, seed).withColumn(
        "extra", lit(1)
    )
    copies = (floor("due") + coalesce("extra", lit(0))).alias("copies")
    return documents.join(rounded_up, "key", "left").select(
        "key", "n_rows", "size", "source_size", "target", copies
    )


def _with_source(key: Column, source: Column) -> Column:
    return key.withField("source", source.cast("string"))


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    values = [
        float(weight)
        for weight in (weights.values() if isinstance(weights, Mapping) else weights)
    ]
    if not values or min(values) < 0:
        raise ValueError("There must be weights, and none below 0")
    if isinstance(weights, Mapping):
        cases = (
            when(col("source").eqNullSafe(lit(name)), value)
            for name, value in zip(weights, values)
        )
        return sources.withColumn("weight", coalesce(*cases, lit(0.0)))
    ranked = with_running_totals(sources, [col("source").asc_nulls_last()], {})
    weight_idx = ((col("position") - 1) % len(values)).cast("int")
    return ranked.withColumn("weight", get(lit(values), weight_idx)).drop("position")


def _with_targets(sources: DataFrame, budget: float, max_copies: int) -> DataFrame:
    """Add each source's ``target`` by water-filling: its weight times a common level, capped at its ceiling.

    Sources reach their ceilings in order of ceiling / weight. Each source gives a candidate level by assuming
    that exactly the preceding sources are capped. No candidate exceeds the true level and one equals it, so
    the maximum is used.
    """
    weight = col("weight")
    ceiling = col("ceiling")
    source_stats = checkpoint_corpus(
        sources.withColumn("ceiling", col("source_size") * max_copies),
        size=coalesce(F.sum("source_size"), lit(0)),
        weight=coalesce(F.sum("weight"), lit(0.0)),
    )
    cumulative = with_running_totals(
        source_stats.rows.filter(weight > 0),
        [ceiling / weight, "source"],
        {"filled": "ceiling", "weight_filled": "weight"},
    )
    remaining_words = budget * source_stats.metrics["size"] - (col("filled") - ceiling)
    remaining_weight = source_stats.metrics["weight"] - (col("weight_filled") - weight)
    level = cumulative.agg(
        coalesce(
            F.max(remaining_words / greatest(remaining_weight, weight)), lit(0.0)
        ).alias("level")
    )
    return join_group_summary(source_stats.rows, level).withColumn(
        "target", least(ceiling, weight * col("level"))
    )


def _pivotal_round(
    fractional: DataFrame, n_nodes: int, fan_in: int, seed: int
) -> DataFrame:
    """Return the ``key`` of each document rounded up, given its fractional ``mass`` in words and its leaf ``node``.

    Each tree level leaves one unrounded document per node. The one remaining at a source's root is rounded
    to the nearest whole copy.
    """
    rounded_up = []
    while True:
        random_key = xxhash64("key", lit(seed), lit(len(rounded_up)))
        candidates = sort_array(
            collect_list(struct(random_key.alias("draw"), "key", "size", "mass"))
        )
        level = checkpoint_corpus(
            _reduce_nodes(
                fractional.groupBy("key.source", "node").agg(
                    candidates.alias("entrants")
                )
            )
        ).rows
        if n_nodes <= 1:
            return union_all(
                [*rounded_up, level.filter(2 * col("mass") >= col("size"))]
            ).select("key")
        rounded_up.append(level.filter("filled"))
        fractional = level.filter(~col("filled")).withColumn(
            "node", floor(col("node") / fan_in)
        )
        n_nodes = -(-n_nodes // fan_in)


def _reduce_nodes(nodes: DataFrame) -> DataFrame:
    """Apply pivotal rounding sequentially to each node's ``entrants``.

    Returns the documents that were rounded up (``filled``) and the last unrounded one with its residual mass.
    """
    candidates = col("entrants")
    initial_state = _pivot_state(
        lit(0), candidates[0]["mass"], array().cast("array<int>")
    )
    challenger_indices = F.slice(
        sequence(lit(0), size(candidates) - 1), 2, size(candidates)
    )
    reduced = nodes.withColumn(
        "outcome", aggregate(challenger_indices, initial_state, _pivot_step)
    )

    output_idx = explode(array_append("outcome.filled", col("outcome.holder")))
    candidate = candidates[col("index")]
    is_rounded_up = col("index") != col("outcome.holder")
    return reduced.withColumn("index", output_idx).select(
        "node",
        candidate["key"].alias("key"),
        candidate["size"].alias("size"),
        when(is_rounded_up, candidate["size"])
        .otherwise(col("outcome.mass"))
        .alias("mass"),
        is_rounded_up.alias("filled"),
    )


def _pivot_state(pivot: Column, mass: Column, rounded_up: Column) -> Column:
    return struct(pivot.alias("holder"), mass.alias("mass"), rounded_up.alias("filled"))


def _pivot_step(state: Column, challenger: Column) -> Column:
    """Transfer mass between the current pivot (``holder``) and ``challenger`` until one is rounded up or down.

    The other keeps the residual mass and becomes the next pivot.
    """
    candidates = col("entrants")
    pivot = state["holder"]
    total_mass = state["mass"] + candidates[challenger]["mass"]
    max_mass = least(total_mass, candidates[pivot]["size"])
    min_mass = greatest(total_mass - candidates[challenger]["size"], lit(0))
    uniform = shiftrightunsigned(xxhash64(candidates[challenger]["draw"]), 11) / float(
        2**53
    )
    pivot_gains = uniform * (max_mass - min_mass) < state["mass"] - min_mass

    recipient = when(pivot_gains, pivot).otherwise(challenger)
    surplus = total_mass - candidates[recipient]["size"]
    rounded_up_state = _pivot_state(
        pivot + challenger - recipient,
        surplus,
        array_append(state["filled"], recipient),
    )
    return when(surplus >= 0, rounded_up_state).otherwise(
        _pivot_state(recipient, total_mass, state["filled"])
    )
