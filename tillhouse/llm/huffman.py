"""Canonical, length-limited Huffman codes for token ids, in blocks that decode independently."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

# The decoder reads 32 bits at a time, and a code can start up to seven bits into its first byte.
MAX_DECODABLE_BITS = 25


def code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Return the optimal code length for each id, limited to ``max_bits``, or 0 for ids that never occur.

    Uses the package-merge algorithm (Larmore and Hirschberg, 1990). Among ids with equal counts, a smaller
    id never gets a longer code. If only one id occurs, it gets a one-bit code.
    """
    if not 1 <= max_bits <= MAX_DECODABLE_BITS:
        raise ValueError(
            f"Codes can be limited to between 1 and {MAX_DECODABLE_BITS} bits, not {max_bits}"
        )
    used_ids = np.flatnonzero(counts)[::-1]
    if len(used_ids) > 2**max_bits:
        raise ValueError(f"{len(used_ids)} ids do not fit in codes of {max_bits} bits")
    ids_by_count = used_ids[np.argsort(counts[used_ids], kind="stable")]
    leaves = counts[ids_by_count]

    levels, packages = [], leaves[:0]
    for _ in range(max_bits):
        items = np.concatenate([leaves, packages])
        order = np.argsort(items, kind="stable")
        levels.append(order < len(leaves))
        packages = items[order][: len(items) // 2 * 2].reshape(-1, 2).sum(axis=1)

    lengths = np.zeros(len(counts), np.uint8)
    n_selected = max(1, 2 * len(leaves) - 2)
    for is_leaf in reversed(levels):
        n_selected_leaves = is_leaf[:n_selected].sum()
        lengths[ids_by_count[:n_selected_leaves]] += 1
        n_selected = 2 * (n_selected - n_selected_leaves)
    return lengths


@dataclass(frozen=True)
class Codebook:
    """Canonical Huffman codebook built from per-id code ``lengths``. Codes are ordered by length, then by id."""

    lengths: np.ndarray
    block_ids: int

    @cached_property
    def width(self) -> int:
        return int(self.lengths.max(initial=1))

    @cached_property
    def table(self) -> np.ndarray:
        """Decoding table that maps each ``width``-bit value to the id whose code is its prefix."""
        used_ids = np.flatnonzero(self.lengths)
        sorted_ids = used_ids[np.argsort(self.lengths[used_ids], kind="stable")]
        entries = np.repeat(
            sorted_ids, 1 << (self.width - self.lengths[sorted_ids].astype(np.int64))
        )
        return np.resize(entries, 1 << self.width).astype(np.uint32)

    @cached_property
    def codes(self) -> np.ndarray:
        """The code for each id, left-aligned in a 64-bit integer."""
        ids, first_entries = np.unique(self.table, return_index=True)
        codes = np.zeros(len(self.lengths), np.uint64)
        codes[ids] = first_entries.astype(np.uint64) << np.uint64(64 - self.width)
        return codes

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """Encode non-empty ``ids`` MSB-first and return the payload and each block's starting bit offset."""
        lengths = self.lengths.take(ids)
        if not lengths.all():
            raise ValueError(f"Id {ids[lengths == 0][0]} has no code")
        ends = np.cumsum(lengths, dtype=np.uint64)
        starts = ends - lengths
        # Pack codes that start in the same 32-bit word into 64 bits; the low half carries over to the next word.
        word_idx = starts >> np.uint64(5)
        word_starts = np.flatnonzero(np.append(True, word_idx[1:] != word_idx[:-1]))
        packed = np.bitwise_or.reduceat(
            self.codes.take(ids) >> (starts & np.uint64(31)), word_starts
        )
        words = np.zeros(len(packed) + 1, ">u4")
        words[:-1] = packed >> np.uint64(32)
        words[1:] |= packed.astype(np.uint32)
        return words.tobytes()[: (int(ends[-1]) + 7) // 8], starts[
            :: self.block_ids
        ].astype(np.int64)

    def decode(self, payload: np.ndarray, block_offsets: np.ndarray) -> np.ndarray:
        """Decode all blocks at once, returning a row of ``block_ids`` ids per bit offset in ``block_offsets``.

        A partial block is padded with arbitrary ids, which the caller must truncate.
        """
        padded = np.concatenate([payload, np.zeros(4 * self.block_ids + 4, np.uint8)])
        lookahead = np.ndarray(len(padded) - 3, ">u4", padded, strides=(1,)).astype(
            np.uint32
        )
        positions = block_offsets.astype(np.int64)
        ids = np.empty((self.block_ids, len(positions)), np.uint32)
        for step_ids in ids:
            bits = lookahead.take(positions >> 3) >> (32 - self.width - (positions & 7))
            self.table.take(bits & (len(self.table) - 1), out=step_ids)
            positions += self.lengths.take(step_ids)
        return ids.T
