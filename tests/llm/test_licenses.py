import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    documents,
    sorted_rows,
    edge_case_rows,
    random_text,
    read_rows,
)
from tillhouse.llm import queries
from tillhouse.llm.licenses import NOTICES, Notice, NoticeFinder, scan_licenses

BASE_LABELS = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
TEXT_FRAGMENTS = ["ab", "abc", "cab", "a", "b", "c", " ", " ", "ab ca"]


def split_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_char != target_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


@settings(max_examples=300)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12), st.integers(0, 2))
def test_seeds_find_all_matches_within_max_edit_distance(fragments, max_edits):
    text = " ".join("".join(fragments).split())
    phrase = "ab cab ab"
    word_spans = [word.span() for word in re.finditer(r"\S+", text)]
    spans = [
        (start, end) for start, _ in word_spans for _, end in word_spans if start < end
    ]
    distances = {
        (start, end): edit_distance(text[start:end], phrase) for start, end in spans
    }
    _, matches = NoticeFinder([Notice(phrase, "label", max_edits)]).scan(text)
    actual = {(start, end): edits for _, start, end, _, _, edits in matches}
    assert all(distances[span] == edits <= max_edits for span, edits in actual.items())
    for (start, end), edits in distances.items():
        if edits <= max_edits:
            overlapping_edits = [
                n_edits
                for (lo, hi), n_edits in actual.items()
                if lo < end and start < hi
            ]
            assert (start, end) in actual or edits and min(overlapping_edits) <= edits


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            "\U0001f600 É: ALL   RIGHTS\nRESERVED.",
            [("ALL   RIGHTS\nRESERVED", "reserved", 0)],
        ),
        (
            "under the GNU Genral Public Licence, v3",
            [("Genral Public Licence", "gpl", 2)],
        ),
        ("allrights reserved", [("allrights reserved", "reserved", 1)]),
        ("(CC-BY-NC)", [("CC-BY", "cc-by", 0), ("CC-BY-NC", "cc-by-nc", 0)]),
        ("gcc by default, submit licenses, some rights reserved", []),
    ],
)
def test_span_offsets_refer_to_original_text(text, expected):
    _, matches = NoticeFinder(NOTICES).scan(text)
    assert [
        (text[start:end], label, edits) for _, start, end, label, _, edits in matches
    ] == expected


def test_handles_edge_case_rows(spark):
    rows = edge_case_rows(10)
    expected = [(doc_id, len(split_words(text)), [], 0.0) for doc_id, text in rows]
    rows += [
        (1, f"{random_text(1, 50_000)} Apache License; cc by cc by"),
        (2, "All rihts reserved"),
    ]
    expected += [
        (1, 50_006, ["apache", "cc-by"], 1.0),
        (2, 3, ["reserved"], 1 - 1 / 19),
    ]
    actual = scan_licenses(documents(spark, rows)).select(
        "doc_id", "n_words", "labels", "score"
    )
    assert sorted_rows(actual.collect()) == sorted_rows(expected)
    assert scan_licenses(documents(spark, [])).collect() == []


def test_job_finds_all_exact_matches(spark, medium_sample):
    expected = []
    for doc_id, text in read_rows(medium_sample, "documents", "doc_id", "text"):
        words = split_words(text)
        ngrams = (
            (n, " ".join(words[n : n + length]))
            for length in (2, 3)
            for n in range(len(words) - length + 1)
        )
        matches = {n: BASE_LABELS[ngram] for n, ngram in ngrams if ngram in BASE_LABELS}
        offset_bounds = min(matches, default=None), max(matches, default=None)
        expected.append(
            (
                doc_id,
                len(words),
                len(matches),
                *offset_bounds,
                ",".join(sorted(set(matches.values()))),
            )
        )
    actual = queries.license_notices(spark, medium_sample).collect()
    assert sorted_rows(row[:6] for row in actual) == sorted_rows(expected)
    assert all(
        set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        for row in actual
    )
    assert {"mit", "apache"} <= {row.labels for row in actual}
