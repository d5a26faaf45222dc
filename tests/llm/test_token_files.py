import heapq
import json
import os
import zlib
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    documents,
    sorted_rows,
    edge_case_rows,
    random_text,
    read_rows,
)
from tillhouse.llm import queries, tokenizing
from tillhouse.llm.huffman import Codebook, code_lengths
from tillhouse.llm.token_files import read_token_files, write_token_files

SPACES = [
    " ",
    "  ",
    "\n",
    "\t",
    "\r\n",
    "\x1c",
    "\x85",
    "\xa0",
    "\N{EM SPACE}",
    "\N{IDEOGRAPHIC SPACE}",
]
FRAGMENTS = [
    *SPACES,
    "a",
    "the",
    "é",
    "à",
    "ß",
    "'s",
    "'",
    "12",
    "!",
    ".",
    ",",
    "\0",
    "\U0001f600",
    "<|endoftext|>",
]


def tokenizer_file(name: str = "byte_bpe_50k.json") -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def plain_ids():
    tokenizer = Tokenizer.from_file(str(tokenizer_file()))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def encode_texts(encoder: tokenizing.TextEncoder, texts: list[str]) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(texts))
    return [part.tolist() for part in np.split(ids, offsets[1:-1])]


@settings(max_examples=60)
@given(st.lists(st.integers(1, 1000), min_size=2, max_size=6), st.integers(3, 4))
def test_code_lengths_are_optimal_within_max_bits(counts, max_bits):
    candidates = np.array(list(product(range(1, max_bits + 1), repeat=len(counts))))
    lengths = code_lengths(np.array(counts), max_bits).astype(int)
    assert lengths.max() <= max_bits and (0.5**lengths).sum() == 1
    assert (
        lengths @ counts
        == (candidates[(0.5**candidates).sum(axis=1) <= 1] @ counts).min()
    )


def test_large_max_bits_matches_unconstrained_huffman_cost():
    counts = np.random.default_rng(0).integers(0, 500, 300)
    heap, total_bits = sorted(counts[counts > 0]), 0
    while len(heap) > 1:
        heapq.heappush(heap, merged := heapq.heappop(heap) + heapq.heappop(heap))
        total_bits += merged
    assert code_lengths(counts, 25) @ counts == total_bits
    with pytest.raises(ValueError, match="do not fit"):
        code_lengths(counts, 8)


def test_codes_are_canonical():
    payload, checkpoints = Codebook(np.uint8([2, 1, 0, 3, 3]), block_ids=2).encode(
        np.array([0, 1, 3, 4])
    )
    assert payload == bytes([0b10_0_110_11, 0b1_0000000]) and checkpoints.tolist() == [
        0,
        3,
    ]


@settings(max_examples=100)
@given(st.lists(st.integers(0, 39), min_size=1, max_size=80), st.integers(6, 25))
def test_blocks_decode_independently_from_checkpoints(ids, max_bits):
    codebook = Codebook(code_lengths(2 ** np.arange(40), max_bits), block_ids=7)
    payload, checkpoints = codebook.encode(np.array(ids))
    for block in range(len(checkpoints)):
        expected = ids[7 * block : 7 * block + 7]
        decoded = codebook.decode(
            np.frombuffer(payload, np.uint8), checkpoints[[block]]
        )
        assert decoded[0, : len(expected)].tolist() == expected


@settings(max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(plain_ids, texts):
    encoder = tokenizing.shared_encoder(tokenizer_file().read_text(), 2)
    assert encode_texts(encoder, texts) == list(map(plain_ids, texts))


def test_full_word_cache_does_not_change_token_ids(plain_ids, monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_BYTES", 200)
    encoder = tokenizing.TextEncoder(tokenizer_file().read_text(), 2)
    for text in (random_text(1, 40), random_text(2, 90), random_text(1, 45)):
        assert encode_texts(encoder, [text]) == [plain_ids(text)]
        assert 0 < sum(map(len, encoder.known_words.to_pylist())) <= 200


def test_other_tokenizers_fall_back_to_full_text_encoding():
    encoder = tokenizing.TextEncoder(
        tokenizer_file("word_bpe_49k.json").read_text(), 70_000
    )
    text = "Some  Words,\nover two lines"
    assert not encoder.by_word
    assert encode_texts(encoder, [text]) == [
        [*encoder.tokenizer.encode(text, add_special_tokens=False).ids, 70_000]
    ]


def test_edge_case_rows_round_trip_in_order_with_contiguous_offsets(
    spark, scattered, plain_ids, tmp_path
):
    rows = [(n * 13 % 50 - 10, random_text(n, n)) for n in range(50)] + edge_case_rows(
        100
    )
    write_token_files(
        documents(spark, rows),
        f"{tmp_path}/ids",
        str(tokenizer_file()),
        2,
        block_ids=16,
        frame_ids=200,
    )
    actual = sorted(
        read_token_files(spark, f"{tmp_path}/ids").collect(), key=lambda row: row.start
    )

    decoded = [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in actual]
    assert sorted_rows(decoded) == sorted_rows(
        (doc_id, plain_ids(text)) for doc_id, text in rows
    )
    assert [row.start for row in actual] == np.cumsum(
        [0, *(row.n_tokens for row in actual[:-1])]
    ).tolist()
    sorted_doc_ids = [None, *sorted(doc_id for doc_id, _ in rows if doc_id is not None)]
    stored_doc_ids = [
        pq.read_table(path)["doc_ids"].to_pylist()
        for path in sorted(tmp_path.rglob("*.parquet"))
    ]
    assert (
        [row.doc_id for row in actual]
        == sorted_doc_ids
        == sum(sum(stored_doc_ids, []), [])
    )

    header = json.loads((tmp_path / "ids" / "header.json").read_text())
    counts = np.bincount(np.concatenate([ids for _, ids in decoded]), minlength=50_257)
    assert (
        header["code_lengths"] == code_lengths(counts, 18).tolist()
        and header["n_tokens"] == counts.sum()
    )
    with pytest.raises(FileExistsError):
        write_token_files(
            documents(spark, rows), f"{tmp_path}/ids", str(tokenizer_file()), 2
        )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_corpora_without_text(spark, rows):
    eos_checksum = zlib.crc32(np.array([2], "<u4"))
    expected = [
        (doc_id, start, 1, eos_checksum) for start, (doc_id, _) in enumerate(rows)
    ]
    assert (
        sorted_rows(queries.export_tokens(documents(spark, rows)).collect()) == expected
    )


def test_job_matches_reference_tokenizer(spark, small_sample, plain_ids):
    expected, start = [], 0
    for doc_id, text in sorted(read_rows(small_sample, "documents", "doc_id", "text")):
        ids = np.array(plain_ids(text), "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sorted_rows(
        queries.token_export(spark, small_sample).collect()
    ) == sorted_rows(expected)
