"""Near-duplicate detection using the Hamming distance between SimHash fingerprints (Charikar, 2002)."""

from functools import partial
from itertools import islice, repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, struct

from tillhouse.llm.corpus import keyed_rows, keyed_texts, checkpoint_corpus
from tillhouse.llm.vantage_points import build_fingerprint_edges
from tillhouse.llm.workers import map_text
from tillhouse.operators.graph import connected_components
from tillhouse.operators.joins import join_skewed

HASH_SEED = 42
SHINGLES_PER_BATCH = 2**15


def fingerprint(text: str, shingle_words: int = 3) -> int:
    """Compute a signed 64-bit SimHash, setting each bit that is set in over half of the shingles' XXH64 hashes.

    Text is ASCII-lowercased and split on ASCII whitespace. Repeated shingles count once per occurrence.
    Text with fewer than ``shingle_words`` words forms a single shingle, and text with no words returns 0.
    """
    words = text.encode().lower().split()
    shingles = map(
        b" ".join,
        zip(*(islice(words, n, None) for n in range(min(shingle_words, len(words))))),
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    bit_counts, total = np.zeros(64, np.int64), 0
    while len(batch := np.fromiter(islice(hashes, SHINGLES_PER_BATCH), np.uint64)):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        total += len(batch)
    return np.packbits(2 * bit_counts > total).view(np.int64).item()


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    shard_size: int = 2**15,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the minimum id in its connected component.

    Documents are connected if their fingerprints are within Hamming distance ``max_distance``. The search is exact.

    Null, empty and blank texts have fingerprint 0 and are matched normally. Each row is grouped by its own text,
    even when ids are duplicated. Null ids sort last, so ``component_id`` is null only if all ids in the group are.
    Text length is unrestricted, other columns are ignored, and empty input produces empty output.
    """
    fingerprints, representatives = _find_group_representatives(
        documents, shingle_words, max_distance, shard_size
    )
    grouped = join_skewed(fingerprints, representatives, ["fingerprint"])
    return grouped.select(
        "key.doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    shard_size: int = 2**15,
) -> DataFrame:
    """Keep exactly one row with the minimum id from each of the ``near_duplicate_groups``, preserving all columns."""
    _, representatives = _find_group_representatives(
        documents, shingle_words, max_distance, shard_size
    )
    keys_to_keep = representatives.select(col("first").alias("key")).distinct()
    return (
        keyed_rows(documents)
        .join(keys_to_keep, "key", "left_semi")
        .dropDuplicates(["key"])
        .select("row.*")
    )


def _find_group_representatives(
    documents: DataFrame, shingle_words: int, max_distance: int, shard_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return the ``fingerprint`` for each row's ``key``, and each fingerprint's representative key (``first``)."""
    if shingle_words < 1:
        raise ValueError(f"A shingle must have at least one word, not {shingle_words}")
    simhash_col = map_text(
        documents.sparkSession,
        partial(fingerprint, shingle_words=shingle_words),
        "long",
        col("text"),
    )
    fingerprints = checkpoint_corpus(
        keyed_texts(documents).select("key", simhash_col.alias("fingerprint"))
    ).rows

    # Deduplicate fingerprints so each is searched once, regardless of how many documents share it.
    sort_key = struct(col("key.doc_id").isNull().alias("lacks_id"), "key")
    distinct = checkpoint_corpus(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("rank"))
    ).rows
    edges = checkpoint_corpus(
        build_fingerprint_edges(distinct, max_distance, shard_size)
    ).rows

    vertices = edges.select(explode(array("src", "dst")).alias("id")).distinct()
    components = connected_components(vertices, edges).select(
        col("id").alias("fingerprint"), "component"
    )
    members = checkpoint_corpus(distinct.join(components, "fingerprint"))
    representatives = members.rows.groupBy("component").agg(
        F.min("rank").alias("leader")
    )
    assignments = join_skewed(
        members.rows, members.lookup(representatives), ["component"]
    ).select("fingerprint", "leader")
    first_key = coalesce("leader.key", "rank.key").alias("first")
    return fingerprints, distinct.join(
        members.lookup(assignments), "fingerprint", "left"
    ).select("fingerprint", first_key)
