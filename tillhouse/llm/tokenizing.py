"""Batch tokenization with a word cache, so each distinct word is tokenized only once."""

import json
import os
from functools import lru_cache
from string import ascii_letters

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tillhouse.llm.workers import (
    to_bytes_and_offsets,
    from_bytes_and_offsets,
    slices_by_size,
)

# Every character a tokenizer may treat as whitespace. All are in the Basic Multilingual Plane.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(2**16))))

# Each worker caches the token ids of its most frequent words, up to this many bytes of words.
REMEMBERED_BYTES = 2**22

# Uncached words are concatenated into strings of about this many bytes for the tokenizer.
ENCODED_BYTES = 2**11


class TextEncoder:
    """Encodes texts like ``Tokenizer.encode(text, add_special_tokens=False)`` and appends ``end_id`` to each."""

    def __init__(self, tokenizer_json: str, end_id: int):
        # Spark already runs one task per core, so tokenizer threads would only add contention.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        vocabulary = self.tokenizer.get_vocab()
        config = json.loads(tokenizer_json)
        self.end_id = end_id
        self.id_count = max(end_id, *vocabulary.values()) + 1
        self.id_type = np.min_scalar_type(self.id_count - 1).newbyteorder("<")
        self.by_word = _respects_word_boundaries(config) and vocabulary.keys() >= set(
            ByteLevel.alphabet()
        )

        # A byte-level token has one character per byte it represents.
        self.token_bytes = np.zeros(self.id_count, np.int64)
        self.token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        for token in config["added_tokens"]:
            self.token_bytes[token["id"]] = len(token["content"].encode())

        self.known_words = self.known_ids = pa.array([], pa.large_binary())
        self.known_counts = np.zeros(0)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the ``len(texts) + 1`` offsets that delimit the texts."""
        ids, offsets = (
            self._encode_by_word(texts) if self.by_word else self._encode_whole(texts)
        )
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        parts = [np.zeros(0, self.id_type)]
        for text in texts.cast(pa.large_string()):
            (encoding,) = self.tokenizer.encode_batch_fast(
                [text.as_py()], add_special_tokens=False
            )
            parts.append(np.array(encoding.ids, self.id_type))
        return np.concatenate(parts), np.cumsum(list(map(len, parts)))

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        content, text_offsets = to_bytes_and_offsets(texts)
        is_boundary = _is_word_end(content)
        is_boundary[text_offsets] = True
        bounds = np.flatnonzero(is_boundary)

        # Put cached words first so they keep their dictionary indices and new words follow them.
        n_cached = len(self.known_words)
        encoded = pa.concat_arrays(
            [self.known_words, from_bytes_and_offsets(content, bounds)]
        ).dictionary_encode()
        words = encoded.dictionary
        indices = encoded.indices[n_cached:].to_numpy()
        word_ids = pa.concat_arrays(
            [self.known_ids, self._encode_words(words[n_cached:])]
        )
        self._remember(
            words, word_ids, np.bincount(indices, minlength=len(words)).astype(float)
        )

        id_bytes, word_offsets = to_bytes_and_offsets(word_ids.take(indices))
        return (
            id_bytes.view(self.id_type),
            word_offsets[np.searchsorted(bounds, text_offsets)]
            // self.id_type.itemsize,
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids, batching adjacent words that the tokenizer is guaranteed to split."""
        content, offsets = to_bytes_and_offsets(words)
        is_chunk_boundary = ~_is_word_end(content)[offsets]
        is_chunk_boundary[
            [chunk.start for chunk in slices_by_size(np.diff(offsets), ENCODED_BYTES)]
        ] = True
        ids, _ = self._encode_whole(
            from_bytes_and_offsets(content, offsets[is_chunk_boundary])
        )
        token_offsets = np.searchsorted(
            np.cumsum(self.token_bytes[ids]), offsets, side="right"
        )
        return from_bytes_and_offsets(ids, token_offsets * self.id_type.itemsize)

    def _remember(
        self, words: pa.Array, word_ids: pa.Array, counts: np.ndarray
    ) -> None:
        """Cache the words with the highest frequency per byte. Counts decay so the cache adapts to the corpus."""
        counts[: len(self.known_counts)] += 0.95 * self.known_counts
        sizes = np.diff(to_bytes_and_offsets(words)[1])
        priority_order = np.argsort(-counts / sizes)
        keep = np.empty(len(words), bool)
        keep[priority_order] = np.cumsum(sizes[priority_order]) <= REMEMBERED_BYTES
        self.known_words, self.known_ids, self.known_counts = (
            words.filter(keep),
            word_ids.filter(keep),
            counts[keep],
        )


@lru_cache(maxsize=1)
def shared_encoder(tokenizer_json: str, end_id: int) -> TextEncoder:
    """Return the process-wide encoder, so its word cache is reused across tasks."""
    return TextEncoder(tokenizer_json, end_id)


def _respects_word_boundaries(config: dict) -> bool:
    """Return True if no token or rule of this tokenizer crosses a word boundary."""
    splitter = config["pre_tokenizer"] or {}
    if (
        splitter.get("type") != "ByteLevel"
        or not splitter.get("use_regex", True)
        or splitter["add_prefix_space"]
    ):
        return False
    has_affixes = any(
        config["model"].get(name)
        for name in ("continuing_subword_prefix", "end_of_word_suffix")
    )
    crosses_boundary = any(
        token["rstrip"]
        or token["single_word"]
        or set(token["content"]) & set(WHITE_SPACE + ".,")
        for token in config["added_tokens"]
    )
    return config["model"].get("type") == "BPE" and not (
        config["normalizer"] or has_affixes or crosses_boundary
    )


def _is_word_end(content: np.ndarray) -> np.ndarray:
    """Return a mask of the offsets, 0 through ``len(content)``, where a byte-level tokenizer always splits.

    It splits before a space or newline not preceded by whitespace, and between a letter and a period or comma.
    """
    could_be_space = np.zeros((256, 256), bool)
    for encoded in map(str.encode, WHITE_SPACE):
        could_be_space[
            encoded[-2] if len(encoded) > 1 else slice(None), encoded[-1]
        ] = True
    is_letter = np.isin(np.arange(256), list(ascii_letters.encode()))

    is_end = np.zeros(len(content) + 1, bool)
    spaces = np.flatnonzero((content[2:] == ord(" ")) | (content[2:] == ord("\n")))
    is_end[2:][spaces] = ~could_be_space[content[spaces], content[1:][spaces]]
    punctuation = np.flatnonzero((content[1:] == ord(".")) | (content[1:] == ord(",")))
    is_end[1:][punctuation] = is_letter[content[punctuation]]
    return is_end
