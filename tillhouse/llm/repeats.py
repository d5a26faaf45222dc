"""Exact substring deduplication across documents, using one suffix array per shard.

A "window" is a substring of the minimum duplicate length. Identical windows must land in the same shard
regardless of where they occur in the corpus, so sharding is content-based:

1. A window's "anchor" is its minimizer: the minimum hash of its k-grams (Roberts et al., 2004). Identical
   windows share an anchor, as do most adjacent ones. A run of windows with the same anchor is a "segment".
2. Anchors are counted across the corpus. A segment with a unique anchor cannot contain a duplicate.
3. The remaining segments are sharded by anchor and exact copies are deduplicated. Within each shard, a suffix
   array and its longest common prefix (LCP) array identify equal windows. Anchors only determine routing.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    lit,
    sha2,
    struct,
    unhex,
    when,
)

from tillhouse.llm.corpus import keyed_texts, checkpoint_corpus
from tillhouse.llm.suffix_array import (
    eight_byte_words,
    permuted_lcp_array,
    suffix_array,
)
from tillhouse.llm.workers import (
    to_bytes_and_offsets,
    concat_ranges,
    from_bytes_and_offsets,
    find_run_starts,
    ship_library,
    slices_by_size,
    rebatch_by_group,
)
from tillhouse.operators.joins import join_skewed

# Chunk sizes, in bytes of text, for hashing, anchor counting and segment extraction.
HASH_CHUNK_BYTES = 2**16
COUNT_CHUNK_BYTES = 2**23
SEGMENT_CHUNK_BYTES = 2**21

# Anchors are counted in buckets: one per BUCKET_BYTES of text, with a minimum that keeps partitions balanced.
BUCKET_BYTES = 2**23
BUCKETS_PER_PARTITION = 4

# A null segment marks a known duplicate, which is removed in full without being searched. A segment that
# repeats within a document is stored once, with each occurrence's offset from ``start`` in ``shifts``.
SEGMENT_SCHEMA = "route long, segment binary, doc_id long, digest long, start int, end int, shifts array<int>"
SPAN_COLUMNS = ["doc_id", "digest", "start", "end"]
SPAN_LIST_TYPE = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))

NO_DOCUMENT = np.iinfo(np.int64).max
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def remove_repeats(
    documents: DataFrame,
    min_bytes: int = 50,
    shard_bytes: int = 2**20,
    hot_anchor_threshold: int = 10_000,
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` that also occurs in a document with a smaller id.

    Returns one row per input row: ``doc_id``, ``n_bytes`` of its UTF-8 text, the maximal removed ``spans`` (byte
    ``start`` and exclusive ``end``) and the ``kept`` bytes, which may split a multi-byte character.
    Matches never cross document boundaries and are computed on the original text, before any removal.

    Each task indexes about ``shard_bytes`` at a time. To avoid skew, windows whose anchor occurs more than
    ``hot_anchor_threshold`` times are sharded by window hash instead. Neither setting affects the result.

    Null text is treated as empty. Rows sharing an id are not deduplicated against each other, and each gets its
    own result. Rows with a null id are left intact and never cause removals from other rows.
    Text length is unrestricted, other columns are ignored, and empty input produces empty output.
    """
    if min_bytes < 8:
        raise ValueError(f"Repeats must be at least 8 bytes long, not {min_bytes}")
    ship_library(documents.sparkSession)
    texts = keyed_texts(documents).select("key.*", col("text").cast("binary"))
    eligible_texts = texts.filter(
        col("doc_id").isNotNull() & (F.length("text") >= min_bytes)
    )

    content_hashes = checkpoint_corpus(
        eligible_texts.select(
            "doc_id",
            "digest",
            unhex(sha2("text", 256)).alias("sha"),
            F.length("text").alias("end"),
        ),
        total_bytes=F.sum("end"),
    )
    exact_duplicates = checkpoint_corpus(_exact_duplicate_spans(content_hashes.rows))
    deduplicated = eligible_texts.join(
        exact_duplicates.lookup(), ["doc_id", "digest"], "left_anti"
    )
    partitions = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = max(
        BUCKETS_PER_PARTITION * partitions,
        (content_hashes.metrics["total_bytes"] or 0) // BUCKET_BYTES,
    )

    repeated = checkpoint_corpus(
        _repeated_anchors(deduplicated, min_bytes, buckets)
    ).rows
    # Both joins keep all texts and use only doc_id as the join key, so they reuse one shuffle of the corpus.
    is_candidate = col("repeated").isNotNull() & (F.length("text") >= min_bytes)
    spans = (
        texts.join(
            _anchors_by_document(repeated, hot_anchor_threshold), "doc_id", "left"
        )
        .withColumn("text", when(is_candidate, col("text")))
        .mapInArrow(partial(_extract_segments, min_bytes, buckets), SEGMENT_SCHEMA)
        .repartition("route")
        .sortWithinPartitions("route")
        .mapInArrow(
            partial(_search_shards, min_bytes, shard_bytes),
            "doc_id long, digest long, start int, end int",
        )
    )
    spans_by_text = (
        spans.unionByName(exact_duplicates.rows)
        .groupBy(col("doc_id").alias("own_id"), col("digest").alias("own_digest"))
        .agg(collect_list(struct("start", "end")).alias("spans"))
    )
    # Use between() because an equality would make digest a second join key and force an extra shuffle.
    join_cond = (col("doc_id") == col("own_id")) & col("digest").between(
        col("own_digest"), col("own_digest")
    )
    joined = texts.join(spans_by_text, join_cond, "left").select(
        "doc_id", "text", "spans"
    )
    return joined.mapInArrow(
        _remove_spans,
        "doc_id long, n_bytes long, spans array<struct<start: int, end: int>>, kept binary",
    )


def _exact_duplicate_spans(content_hashes: DataFrame) -> DataFrame:
    """Return a full-text span for each exact duplicate of a lower-id document. These add no new substrings."""
    first_ids = content_hashes.groupBy("sha").agg(F.min("doc_id").alias("first_id"))
    duplicates = join_skewed(content_hashes, first_ids, ["sha"]).filter(
        col("doc_id") > col("first_id")
    )
    return duplicates.withColumn("start", lit(0)).select(*SPAN_COLUMNS).distinct()


def _hash_windows(text: np.ndarray, length: int) -> np.ndarray:
    """Hash every sliding window of ``length`` bytes. ``length`` must be at least 8."""
    words = eight_byte_words(text).copy()
    hashes = np.zeros(len(text) - length + 1, np.uint64)
    for offset in [*range(0, length - 8, 8), length - 8]:
        hashes ^= words[offset : offset + len(hashes)]
        hashes *= HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(29)
    return hashes


def _find_segments(
    text: np.ndarray, min_bytes: int, buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and anchor of each segment. An anchor's upper 32 bits are its bucket.

    Segments are capped at ``min_bytes`` windows, so all windows in a segment overlap.
    """
    anchor_bytes = max(8, min_bytes // 16 * 8)
    starts, anchors = [], []
    for offset in range(0, len(text) - min_bytes + 1, HASH_CHUNK_BYTES):
        minimizers = _hash_windows(
            text[offset : offset + HASH_CHUNK_BYTES + min_bytes - 1], anchor_bytes
        )
        covered = 1
        while shift := min(covered, min_bytes - anchor_bytes + 1 - covered):
            minimizers = np.minimum(minimizers[:-shift], minimizers[shift:])
            covered = covered + shift
        run_starts = find_run_starts(minimizers)
        segments_per_run = -(-np.diff(run_starts, append=len(minimizers)) // min_bytes)
        segment_starts = (
            np.repeat(run_starts, segments_per_run)
            + concat_ranges(segments_per_run) * min_bytes
        )
        starts.append(segment_starts + offset)
        anchors.append(minimizers[segment_starts] % np.uint64(buckets << 32))
    return np.concatenate(starts), np.concatenate(anchors).astype(np.int64)


def _text_chunks(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Yield ``(rows, texts)`` chunks containing about ``size`` bytes of text each."""
    for batch in batches:
        content, offsets = to_bytes_and_offsets(batch["text"])
        texts = np.split(content, offsets[1:-1])
        for chunk in slices_by_size(np.diff(offsets), size):
            yield batch[chunk], texts[chunk]


def _repeated_anchors(texts: DataFrame, min_bytes: int, buckets: int) -> DataFrame:
    """Return ``doc_id`` and ``anchor`` for each segment whose anchor occurs more than once in the corpus."""
    return (
        texts.select("doc_id", "text")
        .mapInArrow(
            partial(_list_anchors, min_bytes, buckets),
            "bucket long, salt long, checks array<int>, doc_ids array<long>",
        )
        .repartition("bucket", "salt")
        .sortWithinPartitions("bucket", "salt")
        .mapInArrow(_filter_repeated_anchors, "doc_id long, anchor long")
    )


def _list_anchors(
    min_bytes: int, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack anchors into one row per chunk, bucket and salt, storing their lower 32 bits in ``checks``.

    Two occurrences per chunk are enough to detect a repeated anchor. Any others get a nonzero ``salt``,
    which spreads them across partitions so that very common passages do not cause skew.
    """
    for rows, texts in _text_chunks(batches, COUNT_CHUNK_BYTES):
        anchors_per_doc = [
            _find_segments(text, min_bytes, buckets)[1] for text in texts
        ]
        anchors = np.concatenate(anchors_per_doc)
        order = np.argsort(anchors)
        anchors = anchors[order]
        doc_ids = np.repeat(rows["doc_id"].to_numpy(), list(map(len, anchors_per_doc)))[
            order
        ]
        needs_salt = np.zeros(len(anchors), bool)
        needs_salt[2:] = anchors[2:] == anchors[:-2]
        for mask, salt in ((~needs_salt, 0), (needs_salt, doc_ids[0] | 1)):
            bucket = anchors[mask] >> 32
            low_bits = anchors[mask].astype(np.int32)
            starts = find_run_starts(bucket)
            to_lists = partial(pa.ListArray.from_arrays, np.append(starts, len(bucket)))
            columns = (
                bucket[starts],
                np.full(len(starts), salt),
                to_lists(low_bits),
                to_lists(doc_ids[mask]),
            )
            yield pa.record_batch(
                list(columns), names=["bucket", "salt", "checks", "doc_ids"]
            )


def _filter_repeated_anchors(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def unpack_anchors(rows: pa.RecordBatch) -> pa.RecordBatch:
        buckets = np.repeat(
            rows["bucket"].to_numpy(), rows["checks"].value_lengths().to_numpy()
        )
        anchors = buckets << 32 | rows["checks"].flatten().to_numpy().view(np.uint32)
        return pa.record_batch({"doc_id": rows["doc_ids"].flatten(), "anchor": anchors})

    for rows in rebatch_by_group(batches, ["bucket", "salt"]):
        is_salted = rows["salt"].to_numpy() != 0
        yield unpack_anchors(rows.filter(is_salted))
        bounds = np.append(
            find_run_starts(rows["bucket"].to_numpy(), is_salted), len(rows)
        )
        for bucket in (
            unpack_anchors(rows[start:end])
            for start, end in pairwise(bounds)
            if not is_salted[start]
        ):
            _, inverse, counts = np.unique(
                bucket["anchor"].to_numpy(), return_inverse=True, return_counts=True
            )
            yield bucket.filter(counts[inverse] > 1)


def _anchors_by_document(repeated: DataFrame, hot_anchor_threshold: int) -> DataFrame:
    hot_anchors = checkpoint_corpus(
        repeated.groupBy("anchor").count().filter(col("count") > hot_anchor_threshold)
    )
    return (
        repeated.join(hot_anchors.lookup(), "anchor", "left")
        .repartition("doc_id")
        .groupBy("doc_id")
        .agg(
            collect_list("anchor").alias("repeated"),
            collect_set(when(col("count").isNotNull(), col("anchor"))).alias("crowded"),
        )
    )


def _route_segments(
    text: np.ndarray,
    repeated: np.ndarray,
    hot_anchors: np.ndarray,
    min_bytes: int,
    buckets: int,
) -> np.ndarray:
    """Return the routing key, start and end of candidate segments, splitting those with hot anchors into windows."""
    starts, anchors = _find_segments(text, min_bytes, buckets)
    n_windows = np.diff(starts, append=len(text) - min_bytes + 1)
    is_hot = np.isin(anchors, hot_anchors)
    routed = np.stack([anchors, starts, starts + n_windows + min_bytes - 1])[
        :, np.isin(anchors, repeated) & ~is_hot
    ]
    if not is_hot.any():
        return routed
    hot_starts = np.flatnonzero(np.repeat(is_hot, n_windows))
    return np.hstack(
        [
            routed,
            [
                _hash_windows(text, min_bytes)[hot_starts].view(np.int64),
                hot_starts,
                hot_starts + min_bytes,
            ],
        ]
    )


def _extract_segments(
    min_bytes: int, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows, texts in _text_chunks(
        (batch.drop_null() for batch in batches), SEGMENT_CHUNK_BYTES
    ):
        segments = [
            _route_segments(
                text,
                repeated.values.to_numpy(),
                hot_anchors.values.to_numpy(),
                min_bytes,
                buckets,
            )
            for text, repeated, hot_anchors in zip(
                texts, rows["repeated"], rows["crowded"]
            )
        ]
        content, offsets = to_bytes_and_offsets(rows["text"])
        routed = np.vstack(
            [
                np.hstack(segments),
                np.repeat(np.arange(len(rows)), [part.shape[1] for part in segments]),
            ]
        )
        for part in slices_by_size(routed[2] - routed[1], SEGMENT_CHUNK_BYTES):
            route, start, end, row = routed[:, part]
            segment_bytes = content[
                np.repeat(offsets[row] + start, end - start)
                + concat_ranges(end - start)
            ]
            columns = {
                "route": route,
                "segment": from_bytes_and_offsets(
                    segment_bytes, np.append(0, np.cumsum(end - start))
                ).cast(pa.binary()),
                "doc_id": rows["doc_id"].take(row),
                "digest": rows["digest"].take(row),
                "start": start.astype(np.int32),
                "end": end.astype(np.int32),
            }
            yield _resolve_duplicate_segments(
                _deduplicate_within_documents(pa.record_batch(columns), row)
            )


def _deduplicate_within_documents(
    rows: pa.RecordBatch, doc_indices: np.ndarray
) -> pa.RecordBatch:
    """Keep one row per document and distinct segment, recording the relative offsets of repeats in ``shifts``."""
    dedup_keys = (
        doc_indices * len(rows) + rows["segment"].dictionary_encode().indices.to_numpy()
    )
    order = np.argsort(dedup_keys, kind="stable")
    group_starts = find_run_starts(dedup_keys[order])
    starts = rows["start"].to_numpy()[order]
    counts = np.diff(group_starts, append=len(rows))
    shifts = starts - np.repeat(starts[group_starts], counts)
    shift_lists = pa.ListArray.from_arrays(
        np.append(group_starts, len(rows)), shifts, mask=pa.array(counts == 1)
    )
    return rows.take(order[group_starts]).append_column("shifts", shift_lists)


def _expand_shifts(spans: pa.RecordBatch) -> pa.RecordBatch:
    """Explode each span by its ``shifts``, merging overlapping occurrences such as those in a periodic run."""
    shifts = spans["shifts"].fill_null(pa.scalar([0], spans["shifts"].type))
    row = shifts.value_parent_indices().to_numpy()
    shift = shifts.flatten().to_numpy()
    start, end = (spans[bound].to_numpy()[row] + shift for bound in ("start", "end"))
    is_boundary = np.ones(len(row) + 1, bool)
    is_boundary[1:-1] = (row[1:] != row[:-1]) | (start[1:] > end[:-1])
    doc_keys = spans.select(["doc_id", "digest"]).take(row[is_boundary[:-1]])
    return pa.record_batch(
        [*doc_keys.columns, start[is_boundary[:-1]], end[is_boundary[1:]]],
        names=SPAN_COLUMNS,
    )


def _distinct_segments(rows: pa.RecordBatch) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct segments, each row's index into them, and the minimum ``doc_id`` per segment."""
    encoded = rows["segment"].dictionary_encode(null_encoding="encode")
    indices = encoded.indices.to_numpy()
    first_ids = np.full(len(encoded.dictionary), NO_DOCUMENT)
    np.minimum.at(first_ids, indices, rows["doc_id"].to_numpy())
    return encoded.dictionary, indices, first_ids


def _resolve_duplicate_segments(rows: pa.RecordBatch) -> pa.RecordBatch:
    """Null out segments that also occur under a smaller id in ``rows``, and route those rows by ``doc_id``."""
    _, indices, first_ids = _distinct_segments(rows)
    doc_ids = rows["doc_id"].to_numpy()
    is_duplicate = doc_ids > first_ids[indices]
    route = np.where(is_duplicate, doc_ids, rows["route"].to_numpy())
    segment = rows["segment"].take(pa.array(np.arange(len(rows)), mask=is_duplicate))
    return rows.set_column(0, "route", pa.array(route)).set_column(
        1, "segment", segment
    )


def _search_shards(
    min_bytes: int, shard_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split a partition sorted by ``route`` into shards and yield the spans to remove from each."""
    pending: list[pa.RecordBatch] = []
    for batch in map(_resolve_duplicate_segments, batches):
        yield _expand_shifts(batch.filter(batch["segment"].is_null()))
        rows = pa.concat_batches([*pending, batch.filter(batch["segment"].is_valid())])
        route_bounds = np.append(find_run_starts(rows["route"].to_numpy()), len(rows))
        route_bytes = np.diff(to_bytes_and_offsets(rows["segment"])[1][route_bounds])
        parts = slices_by_size(route_bytes, shard_bytes)
        shards = [
            rows[route_bounds[part.start] : route_bounds[part.stop]] for part in parts
        ]
        yield from (_search_shard(shard, min_bytes) for shard in shards[:-1])
        pending = shards[-1:]
    yield from (_search_shard(shard, min_bytes) for shard in pending)


def _search_shard(rows: pa.RecordBatch, min_bytes: int) -> pa.RecordBatch:
    """Return the duplicate span, if any, for each row. Rows must be grouped by ``route``."""
    segments, indices, first_ids = _distinct_segments(rows)
    # Skip routes whose distinct segments all first occur in the same document, as there is no earlier match to find.
    route_starts = find_run_starts(rows["route"].to_numpy())
    needs_search = np.minimum.reduceat(
        first_ids[indices], route_starts
    ) < np.maximum.reduceat(first_ids[indices], route_starts)
    candidates = np.unique(
        indices[np.repeat(needs_search, np.diff(route_starts, append=len(rows)))]
    )
    spans = np.zeros((2, len(segments)), np.int32)
    spans[:, candidates] = _repeated_spans(
        segments.take(candidates), first_ids[candidates], min_bytes
    )

    is_duplicate = rows["doc_id"].to_numpy() > first_ids[indices]
    full_spans = np.stack([rows["start"].to_numpy(), rows["end"].to_numpy()])
    start, end = np.where(is_duplicate, full_spans, full_spans[0] + spans[:, indices])
    columns = [rows["doc_id"], rows["digest"], start, end, rows["shifts"]]
    return _expand_shifts(
        pa.record_batch(columns, names=[*SPAN_COLUMNS, "shifts"]).filter(start < end)
    )


def _repeated_spans(
    segments: pa.Array, first_ids: np.ndarray, min_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end of the windows each segment shares with a lower-id segment (end is 0 if none).

    All windows in a segment overlap, so the duplicated ones form a single span.
    """
    text, offsets = to_bytes_and_offsets(segments)
    lengths = np.diff(offsets)
    local_offsets = concat_ranges(lengths)
    is_window = local_offsets <= np.repeat(lengths - min_bytes, lengths)
    doc_ids = np.where(is_window, np.repeat(first_ids, lengths), NO_DOCUMENT)

    # Suffixes that start with the same window are adjacent in the suffix array.
    order = suffix_array(text)
    groups = np.flatnonzero(permuted_lcp_array(text, order)[order] < min_bytes)
    min_doc_ids = np.empty_like(doc_ids)
    min_doc_ids[order] = np.repeat(
        np.minimum.reduceat(doc_ids[order], groups), np.diff(groups, append=len(text))
    )
    is_duplicate = is_window & (min_doc_ids < doc_ids)
    return (
        np.minimum.reduceat(
            np.where(is_duplicate, local_offsets, len(text)), offsets[:-1]
        ),
        np.maximum.reduceat(
            np.where(is_duplicate, local_offsets + min_bytes, 0), offsets[:-1]
        ),
    )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, texts in _text_chunks(batches, COUNT_CHUNK_BYTES):
        spans = [
            _merge_spans(doc_spans.values) if doc_spans.is_valid else []
            for doc_spans in rows["spans"]
        ]
        cleaned = [
            b"".join(np.split(text, np.ravel(removed).astype(int))[::2])
            for text, removed in zip(texts, spans)
        ]
        columns = (
            rows["doc_id"],
            list(map(len, texts)),
            pa.array(spans, SPAN_LIST_TYPE),
            pa.array(cleaned, pa.binary()),
        )
        yield pa.record_batch(
            list(columns), names=["doc_id", "n_bytes", "spans", "kept"]
        )


def _merge_spans(spans: pa.StructArray) -> list[tuple[int, int]]:
    starts, ends = (np.sort(bounds.to_numpy()) for bounds in spans.flatten())
    gaps = starts[1:] > ends[:-1]
    return list(
        zip(
            starts[np.append(True, gaps)].tolist(), ends[np.append(gaps, True)].tolist()
        )
    )
