"""Suffix arrays by induced sorting (Nong, Zhang and Chan, 2009) and their permuted common prefixes.

These run inside a task, on one shard of ``repeats``.
"""

import numpy as np

from tillhouse.llm.workers import concat_ranges

PENDING = -1
MIN_LOOKAHEAD = 256


def suffix_array(text: np.ndarray) -> np.ndarray:
    """The start of every suffix in ascending order, for an array of integers that are not negative.

    A suffix is "smaller" if it sorts before the next one, and "leftmost" if the one before it is not.
    Sorted leftmost suffixes induce the order of all others. To sort them, the substrings between them
    are ranked by a first induction, and the text of those ranks, at most half as long, is sorted in turn.
    """
    if len(text) < 2:
        return np.arange(len(text))
    smaller = _classify_suffixes(text)
    is_leftmost = np.concatenate([[False], smaller[1:] & ~smaller[:-1]])
    leftmost = np.flatnonzero(is_leftmost)
    buckets = _Buckets(text, smaller)
    order = buckets.induce(leftmost[np.argsort(text[leftmost], kind="stable")])
    if len(leftmost) < 2:
        return order

    by_substring = (np.cumsum(is_leftmost, dtype=np.int32) - 1)[
        order.compress(is_leftmost[order])
    ]
    ranks = _rank_substrings(text, leftmost, by_substring)
    all_differ = ranks[by_substring[-1]] == len(leftmost) - 1
    return buckets.induce(leftmost[by_substring if all_differ else suffix_array(ranks)])


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Which suffixes are smaller than the next. The end of the text sorts before every symbol."""
    run_ends = np.flatnonzero(np.append(text[:-1] != text[1:], True))
    rises = np.append(text[:-1] < text[1:], False)
    return np.repeat(rises[run_ends], np.diff(run_ends, prepend=-1))


def _rank_substrings(
    text: np.ndarray, leftmost: np.ndarray, in_order: np.ndarray
) -> np.ndarray:
    """The rank of the substring from each leftmost suffix up to the next; equal substrings share one."""
    starts = leftmost[in_order]
    lengths = np.diff(leftmost, append=len(text))[in_order]
    alike = np.flatnonzero(lengths[1:] == lengths[:-1])
    pair = np.repeat(alike, lengths[alike])
    offset = concat_ranges(lengths[alike])
    differs = np.ones(len(starts) - 1, bool)
    differs[alike] = False
    differs[pair[text[starts[pair] + offset] != text[starts[1:][pair] + offset]]] = True
    ranks = np.zeros(len(starts), np.int32)
    ranks[in_order[1:]] = np.cumsum(differs)
    return ranks.astype(np.min_scalar_type(ranks[in_order[-1]]))


class _Buckets:
    """The suffix array as one bucket per first symbol, each with its larger suffixes before its smaller ones."""

    def __init__(self, text: np.ndarray, smaller: np.ndarray):
        self.text = text
        self.smaller = smaller
        sizes = np.bincount(
            2 * text.astype(np.intp) + smaller, minlength=2 * int(text.max()) + 2
        )
        ends = np.cumsum(sizes)
        self.heads = (ends - sizes)[::2]
        self.middles = ends[::2]
        self.tails = ends[1::2]
        self.holds_smaller = np.repeat(np.arange(len(sizes)) % 2 == 1, sizes)

    def induce(self, seeds: np.ndarray) -> np.ndarray:
        """All suffixes in the order that follows from leftmost ``seeds``, which ascend in their first symbol."""
        # Suffix 0 has none before it to induce, so it also stands for a slot that is to be passed over.
        order = np.where(self.holds_smaller, 0, PENDING)
        _append_to_buckets(order, self.middles.copy(), seeds, self.text[seeds])
        heads = self.heads.copy()
        _append_to_buckets(order, heads, np.array([len(order) - 1]), self.text[-1:])
        self._scan(order, heads, ~self.smaller)
        order[self.holds_smaller] = PENDING
        self._scan(order[::-1], len(order) - self.tails, self.smaller)
        return order

    def _scan(
        self, order: np.ndarray, next_slots: np.ndarray, wanted: np.ndarray
    ) -> None:
        """Read ``order`` once, and append the suffix before each to its bucket if that one is ``wanted``.

        All slots up to the first pending one are final, so each step takes that whole stretch.
        """
        follows_wanted = np.concatenate([[False], wanted[:-1]])
        done, lookahead = 0, MIN_LOOKAHEAD
        while done < len(order):
            stretch = order[done : done + lookahead]
            lowest = stretch.argmin()
            if stretch[lowest] == PENDING:
                stretch = stretch[:lowest]
            done = done + len(stretch)
            lookahead = MIN_LOOKAHEAD + 2 * len(stretch)
            suffixes = stretch.compress(follows_wanted[stretch]) - 1
            if len(suffixes):
                symbols = self.text[suffixes]
                by_symbol = symbols.argsort(kind="stable")
                _append_to_buckets(
                    order, next_slots, suffixes[by_symbol], symbols[by_symbol]
                )


def _append_to_buckets(
    order: np.ndarray, next_slots: np.ndarray, suffixes: np.ndarray, symbols: np.ndarray
) -> None:
    """Put ``suffixes`` into the next slots of the buckets of their ``symbols``, which ascend."""
    numbers = np.arange(len(symbols))
    first_of_symbol = numbers.copy()
    first_of_symbol[1:] *= symbols[1:] != symbols[:-1]
    buckets = symbols.astype(np.intp)
    order[next_slots[buckets] + numbers - np.maximum.accumulate(first_of_symbol)] = (
        suffixes
    )
    np.add.at(next_slots, buckets, 1)


def eight_byte_words(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each position as a little-endian number, with zeros beyond the end."""
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    return np.ndarray(len(text) + 1, "<u8", padded, strides=(1,))


def permuted_lcp_array(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each position of a text of bytes, how many its suffix shares with the one before it in ``order``.

    Where both suffixes continue the pair of the previous position, the value is one less than there. Only
    the others are compared, eight bytes at a time (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    size = len(text)
    before = np.full(size, size)
    before[order[1:]] = order[:-1]
    follows = np.zeros(size, bool)
    follows[1:] = (before[1:] == before[:-1] + 1) & (
        text[:-1] == text.take(before[:-1], mode="clip")
    )

    words = eight_byte_words(text)
    match_ends = np.zeros(size, np.intp)
    positions = np.flatnonzero(~follows)
    here, there = positions, before[positions]
    while len(positions):
        difference = words[here] ^ words[there]
        equal_bytes = np.bitwise_count(~difference & (difference - np.uint64(1))) >> 3
        step = np.minimum(equal_bytes, size - np.maximum(here, there))
        match_ends[positions] = here + step
        goes_on = np.flatnonzero(step == 8)
        positions = positions[goes_on]
        here = here[goes_on] + 8
        there = there[goes_on] + 8
    return np.maximum.accumulate(match_ends) - np.arange(size)
