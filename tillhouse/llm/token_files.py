"""Read and write a corpus as compressed token ids, sorted by ascending ``doc_id``.

A token directory contains:

``header.json``
    The code length of each id, which defines the canonical Huffman code; the number of ids per block; and
    the totals. It is written last, so a directory without it is incomplete.
``frames/shard=NNNNNN/``
    Parquet files whose rows are frames of whole documents: the frame's global token offset ``start``, its
    ``doc_ids`` and their ``lengths`` in tokens, the encoded ``payload``, and ``checkpoints``, the bit offset
    of each block in the payload. Any block can be decoded independently from its checkpoint.
"""

import json
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm.corpus import keyed_texts, checkpoint_corpus
from tillhouse.llm.huffman import Codebook, code_lengths
from tillhouse.llm.tokenizing import shared_encoder
from tillhouse.llm.workers import (
    to_bytes_and_offsets,
    from_bytes_and_offsets,
    ship_library,
    slices_by_size,
)
from tillhouse.session import session_settings
from tillhouse.sources import files

DOCUMENT_LISTS_SCHEMA = "doc_ids array<long>, lengths array<long>"
FRAME_SCHEMA = (
    f"start long, {DOCUMENT_LISTS_SCHEMA}, payload binary, checkpoints array<long>"
)

# Chunk sizes in bytes for tokenizing text and for decoding payloads.
TOKENIZE_CHUNK_BYTES = 2**22
DECODE_CHUNK_BYTES = 2**20


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    max_code_bits: int = 18,
    block_ids: int = 256,
    frame_ids: int = 2**16,
) -> None:
    """Tokenize each text in full, append ``end_id``, and write a token directory to ``path``, which must not exist.

    ``tokenizer_file`` is a JSON file from the tokenizers library; no special tokens are added. A single
    Huffman code is built from the token counts of the whole corpus. A frame ends with the document that
    brings it to ``frame_ids`` tokens.

    A null or empty text yields only the end id. Rows are not deduplicated: each is written as a separate
    document. Null ids sort first, and ties are broken by a hash of the text. A very long text produces
    one large frame, other columns are ignored, and empty input produces an empty dataset.
    """
    spark = documents.sparkSession
    if files.exists(spark, path):
        raise FileExistsError(path)
    ship_library(spark)
    tokenizer_json = files.read_text(spark, tokenizer_file)
    encoder = shared_encoder(tokenizer_json, end_id)

    partitioned = (
        keyed_texts(documents)
        .select("key.*", "text")
        .repartitionByRange("doc_id", "digest")
    )
    tokenized = partitioned.sortWithinPartitions("doc_id", "digest").mapInArrow(
        partial(_tokenize_shard, tokenizer_json, end_id, frame_ids),
        f"shard long, start long, end long, {DOCUMENT_LISTS_SCHEMA}, ids binary",
    )
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(TOKENIZE_CHUNK_BYTES)}
    ):
        raw_frames = checkpoint_corpus(tokenized).rows
        counts = _count_ids(raw_frames, encoder.id_type, encoder.id_count)
        codebook = Codebook(code_lengths(counts, max_code_bits), block_ids)

        encode = partial(
            _encode_frames, codebook, encoder.id_type, _shard_starts(raw_frames)
        )
        frames = raw_frames.mapInArrow(
            encode, f"shard string, {FRAME_SCHEMA}"
        ).sortWithinPartitions("shard", "start")
        frames.write.partitionBy("shard").parquet(
            files.child(path, "frames"), compression="none"
        )
    header = {"n_tokens": int(counts.sum()), "end_id": end_id, "block_ids": block_ids}
    header["code_lengths"] = codebook.lengths.tolist()
    files.create_text(spark, files.child(path, "header.json"), json.dumps(header))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a token directory as one row per document: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the global token offset. ``ids`` holds little-endian uint32 values, including the end id.
    """
    ship_library(spark)
    header = json.loads(files.read_text(spark, files.child(path, "header.json")))
    codebook = Codebook(np.array(header["code_lengths"], np.uint8), header["block_ids"])
    frames = spark.read.schema(FRAME_SCHEMA).parquet(
        files.escape_glob(files.child(path, "frames"))
    )
    return frames.mapInArrow(
        partial(_decode_frames, codebook),
        "doc_id long, start long, n_tokens long, ids binary",
    )


def _tokenize_shard(
    tokenizer_json: str, end_id: int, frame_ids: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield frames of uncompressed token ids, with ``start`` and ``end`` relative to the shard."""
    shard_offset = 0
    for batch in batches:
        for chunk in slices_by_size(
            np.diff(to_bytes_and_offsets(batch["text"])[1]), TOKENIZE_CHUNK_BYTES
        ):
            ids, offsets = shared_encoder(tokenizer_json, end_id).encode(
                batch["text"][chunk]
            )
            lengths = np.diff(offsets)
            bounds = [0, *(frame.stop for frame in slices_by_size(lengths, frame_ids))]
            columns = {
                "shard": np.full(len(bounds) - 1, TaskContext.get().partitionId()),
                "start": shard_offset + offsets[bounds[:-1]],
                "end": shard_offset + offsets[bounds[1:]],
                "doc_ids": pa.ListArray.from_arrays(bounds, batch["doc_id"][chunk]),
                "lengths": pa.ListArray.from_arrays(bounds, lengths),
                "ids": from_bytes_and_offsets(ids, offsets[bounds] * ids.itemsize).cast(
                    pa.binary()
                ),
            }
            yield pa.record_batch(columns)
            shard_offset += len(ids)
        pa.default_memory_pool().release_unused()


def _count_ids(raw_frames: DataFrame, id_type: np.dtype, vocab_size: int) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in batches:
            for frame in batch["ids"]:
                counts += np.bincount(
                    np.frombuffer(frame.as_buffer(), id_type), minlength=vocab_size
                )
        yield pa.record_batch(
            {"id": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    totals = (
        raw_frames.select("ids")
        .mapInArrow(count_partition, "id long, count long")
        .groupBy("id")
        .sum("count")
    )
    counts_by_id = dict(totals.collect())
    return np.array(
        [counts_by_id.get(token_id, 0) for token_id in range(vocab_size)], np.int64
    )


def _shard_starts(raw_frames: DataFrame) -> dict[int, int]:
    """Return the global token offset of each shard. There is one shard per shuffle partition."""
    sizes = dict(sorted(raw_frames.groupBy("shard").max("end").collect()))
    return dict(zip(sizes, np.cumsum([0, *sizes.values()]).tolist()))


def _encode_frames(
    codebook: Codebook,
    id_type: np.dtype,
    shard_starts: dict[int, int],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        encoded = [
            codebook.encode(np.frombuffer(frame.as_buffer(), id_type))
            for frame in batch["ids"]
        ]
        shards = batch["shard"].to_pylist()
        columns = {
            "shard": [f"{shard:06}" for shard in shards],
            "start": batch["start"].to_numpy()
            + [shard_starts[shard] for shard in shards],
            "doc_ids": batch["doc_ids"],
            "lengths": batch["lengths"],
            "payload": [payload for payload, _ in encoded],
            "checkpoints": [checkpoints for _, checkpoints in encoded],
        }
        yield pa.record_batch(columns)


def _decode_frames(
    codebook: Codebook, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in slices_by_size(
            np.diff(to_bytes_and_offsets(batch["payload"])[1]), DECODE_CHUNK_BYTES
        ):
            yield _decode_frame_batch(codebook, batch[chunk])


def _decode_frame_batch(codebook: Codebook, frames: pa.RecordBatch) -> pa.RecordBatch:
    payload, payload_offsets = to_bytes_and_offsets(frames["payload"])
    block_counts = frames["checkpoints"].value_lengths().to_numpy()
    checkpoints = frames["checkpoints"].flatten().to_numpy() + 8 * np.repeat(
        payload_offsets[:-1], block_counts
    )
    blocks = np.split(
        codebook.decode(payload, checkpoints), np.cumsum(block_counts)[:-1]
    )

    lengths = [frame.values.to_numpy() for frame in frames["lengths"]]
    ids = np.concatenate(
        [block.ravel()[: sizes.sum()] for block, sizes in zip(blocks, lengths)],
        dtype="<u4",
    )
    starts = [
        start + np.cumsum(sizes) - sizes
        for start, sizes in zip(frames["start"].to_pylist(), lengths)
    ]
    n_tokens = np.concatenate(lengths)
    columns = {
        "doc_id": frames["doc_ids"].flatten(),
        "start": np.concatenate(starts),
        "n_tokens": n_tokens,
        "ids": from_bytes_and_offsets(
            ids, np.append(0, np.cumsum(n_tokens)) * ids.itemsize
        ).cast(pa.binary()),
    }
    return pa.record_batch(columns)
