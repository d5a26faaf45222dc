"""Detect short license notices in documents, tolerating typos and OCR errors.

Each notice is split into ``max_edits + 1`` seeds, so by the pigeonhole principle every match contains at
least one seed unchanged. A single Aho-Corasick pass finds exact seed matches, and the much slower fuzzy
matching runs only around those candidates.
"""

import re
from array import array
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise
from string import ascii_lowercase, digits
from typing import NamedTuple

import ahocorasick
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    coalesce,
    length,
    lit,
    sort_array,
    transform,
)

from tillhouse.llm.corpus import sanitized_text
from tillhouse.llm.workers import map_text


class Notice(NamedTuple):
    phrase: str
    label: str
    max_edits: int


# Phrases that identify common licenses. Short phrases must match exactly to avoid false positives.
NOTICES = (
    Notice("cc by", "cc-by", 0),
    Notice("general public license", "gpl", 2),
    Notice("all rights reserved", "reserved", 2),
    Notice("creative commons attribution", "cc-by", 3),
    Notice("cc by nc", "cc-by-nc", 0),
    Notice("attribution noncommercial", "cc-by-nc", 2),
    Notice("cc by nd", "cc-by-nd", 0),
    Notice("attribution noderivatives", "cc-by-nd", 2),
    Notice("cc by sa", "cc-by-sa", 0),
    Notice("attribution sharealike", "cc-by-sa", 2),
    Notice("cc0 1 0", "cc0", 0),
    Notice("public domain dedication", "cc0", 2),
    Notice("lesser general public license", "lgpl", 3),
    Notice("affero general public license", "agpl", 3),
    Notice("free documentation license", "gfdl", 2),
    Notice("mozilla public license", "mpl", 2),
    Notice("eclipse public license", "epl", 2),
    Notice("apache license", "apache", 1),
    Notice("mit license", "mit", 0),
    Notice("the mit license", "mit", 1),
    Notice("permission is hereby granted free of charge", "mit", 4),
    Notice("bsd license", "bsd", 0),
    Notice("redistribution and use in source and binary forms", "bsd", 4),
    Notice("alle rechte vorbehalten", "reserved", 2),
    Notice("tous droits réservés", "reserved", 2),
    Notice("todos los derechos reservados", "reserved", 3),
)

# Words consist of ASCII letters, digits and any non-ASCII characters.
WORD = re.compile(r"[0-9A-Za-z\x80-\U0010ffff]+")
WORD_BYTES = bytes(
    byte if byte > 127 or chr(byte) in digits + ascii_lowercase else ord(" ")
    for byte in bytes(range(256)).lower()
)

SCAN_TYPE = (
    "struct<n_words: long, matches: array<struct<"
    "word: long, start: long, end: long, label: string, phrase: string, edits: int>>>"
)


def scan_licenses(
    documents: DataFrame, notices: Sequence[Notice] = NOTICES
) -> DataFrame:
    """Scan each row for notices and return ``doc_id``, ``n_words``, ``matches``, sorted ``labels`` and ``score``.

    Texts and phrases are normalized to words separated by single spaces, with ASCII letters lowercased. A
    match is a sequence of whole words within Levenshtein distance ``max_edits`` of a phrase. It contains the
    zero-based index of its first ``word``, ``start`` and exclusive ``end`` character offsets in the original
    text, ``label``, ``phrase`` and ``edits``. All exact matches are reported. A fuzzy match is dropped in favor
    of an overlapping match of the same phrase with fewer edits, with ties broken by the earlier start. The
    score is the maximum of ``1 - edits / len(phrase)`` over the matches, or 0 if there are none.

    Null or empty text has no words or matches. Rows are scanned independently, even if ids are null or
    duplicated. Texts can be any length, other columns are ignored, and empty input returns an empty result.
    """
    scan = map_text(
        documents.sparkSession, NoticeFinder(notices).scan, SCAN_TYPE, sanitized_text()
    )
    scanned = documents.select("doc_id", scan.alias("scan")).select("doc_id", "scan.*")
    similarities = transform(
        "matches", lambda match: 1 - match["edits"] / length(match["phrase"])
    )
    labels = sort_array(array_distinct("matches.label"))
    return scanned.withColumns(
        {"labels": labels, "score": coalesce(array_max(similarities), lit(0.0))}
    )


def normalize_text(text: str) -> str:
    return b" ".join(text.encode().translate(WORD_BYTES).split()).decode()


class _Match(NamedTuple):
    start: int
    end: int
    edits: int
    notice: Notice


class NoticeFinder:
    """Searches one text at a time for a fixed list of notices."""

    def __init__(self, notices: Sequence[Notice]):
        self.patterns: dict[Notice, list[regex.Pattern]] = {}
        seed_index = defaultdict(list)
        for notice in {
            notice._replace(phrase=normalize_text(notice.phrase)) for notice in notices
        }:
            phrase, _, max_edits = notice
            if not 0 <= max_edits < len(phrase):
                raise ValueError(
                    f"{phrase!r} cannot be searched for with {max_edits} edits"
                )
            boundaries = [
                len(phrase) * n // (max_edits + 1) for n in range(max_edits + 2)
            ]
            for start, end in pairwise(boundaries):
                seed_index[phrase[start:end]].append((notice, end))
            self.patterns[notice] = [
                regex.compile(f"(?:{regex.escape(phrase)}){{e<={edits}}}")
                for edits in range(max_edits + 1)
            ]
        if not seed_index:
            raise ValueError("There must be at least one notice")
        self.seeds = ahocorasick.Automaton()
        for seed, entries in seed_index.items():
            self.seeds.add_word(seed, entries)
        self.seeds.make_automaton()

    def scan(self, text: str) -> tuple[int, list[tuple]]:
        normalized = normalize_text(text)
        candidates = {
            (notice, last + 1 - end)
            for last, entries in self.seeds.iter(normalized)
            for notice, end in entries
        }
        matches = _select_best_matches(
            {
                match
                for notice, start in candidates
                for match in self._verify(normalized, notice, start)
            }
        )
        return normalized.count(" ") + bool(normalized), (
            list(_map_to_original_offsets(text, normalized, matches)) if matches else []
        )

    def _verify(
        self, normalized: str, notice: Notice, expected_start: int
    ) -> Iterator[_Match]:
        """Yield whole-word matches of ``notice`` that start and end within ``max_edits`` of the expected offsets."""
        tolerance = notice.max_edits
        expected_end = expected_start + len(notice.phrase)
        starts = range(
            max(0, expected_start - tolerance),
            min(len(normalized), expected_start + tolerance + 1),
        )
        ends = range(
            max(1, expected_end - tolerance),
            min(len(normalized), expected_end + tolerance) + 1,
        )
        for start in (
            start for start in starts if start == 0 or normalized[start - 1] == " "
        ):
            for end in (
                end for end in ends if end == len(normalized) or normalized[end] == " "
            ):
                candidate = normalized[start:end]
                edit_counts = (
                    edits
                    for edits, pattern in enumerate(self.patterns[notice])
                    if pattern.fullmatch(candidate)
                )
                if (edits := next(edit_counts, None)) is not None:
                    yield _Match(start, end, edits, notice)


def _select_best_matches(matches: set[_Match]) -> list[_Match]:
    covered: set[tuple[Notice, int]] = set()
    selected = []
    for match in sorted(matches, key=lambda match: (match.edits, match)):
        positions = {
            (match.notice, position) for position in range(match.start, match.end)
        }
        if not match.edits or covered.isdisjoint(positions):
            covered |= positions
            selected.append(match)
    return sorted(selected)


def _map_to_original_offsets(
    text: str, normalized: str, matches: list[_Match]
) -> Iterator[tuple]:
    """Map match offsets from the normalized text to the original. ``matches`` must be sorted by start."""
    word_starts = array("q", (word.start() for word in WORD.finditer(text)))
    word = prev_start = 0
    for start, end, edits, notice in matches:
        word, prev_start = word + normalized.count(" ", prev_start, start), start
        last_word = WORD.match(
            text, word_starts[word + normalized.count(" ", start, end)]
        )
        yield word, word_starts[
            word
        ], last_word.end(), notice.label, notice.phrase, edits
