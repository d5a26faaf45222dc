import hashlib
import os
import random
import re

import numpy as np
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
from tillhouse.llm.repeats import remove_repeats
from tillhouse.llm.suffix_array import permuted_lcp_array, suffix_array
from tillhouse.session import session_settings


def reference_remove_repeats(rows: list[tuple], min_length: int) -> list[tuple]:
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_ids = {}
    for doc_id, text in sorted(
        (row for row in texts if row[0] is not None), reverse=True
    ):
        first_ids.update(
            (text[start : start + min_length], doc_id)
            for start in range(len(text) - min_length + 1)
        )
    results = []
    for doc_id, text in texts:
        is_duplicate = np.zeros(len(text), bool)
        for start in range(len(text) - min_length + 1):
            if (
                doc_id is not None
                and first_ids[text[start : start + min_length]] < doc_id
            ):
                is_duplicate[start : start + min_length] = True
        spans = (
            np.flatnonzero(np.diff(is_duplicate, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        results.append(
            (
                doc_id,
                len(text),
                spans,
                np.frombuffer(text, np.uint8)[~is_duplicate].tobytes(),
            )
        )
    return sorted_rows(results)


def run_remove_repeats(spark, rows, *options) -> list[tuple]:
    result = remove_repeats(documents(spark, rows), *options).collect()
    return sorted_rows(
        (row.doc_id, row.n_bytes, list(map(list, row.spans)), bytes(row.kept))
        for row in result
    )


@settings(max_examples=400)
@given(st.lists(st.sampled_from([0, 1, 2, 255]), max_size=40), st.integers(1, 4))
def test_suffix_and_lcp_arrays_match_naive_sort(symbols, repeats):
    text = bytes(symbols) * repeats
    expected = sorted(range(len(text)), key=lambda start: text[start:])
    suffix_order = suffix_array(np.frombuffer(text, np.uint8))
    assert suffix_order.tolist() == expected
    expected_lcp = [
        len(os.path.commonprefix([text[a:], text[b:]]))
        for a, b in zip([len(text), *expected], expected)
    ]
    assert (
        permuted_lcp_array(np.frombuffer(text, np.uint8), suffix_order)[
            suffix_order
        ].tolist()
        == expected_lcp
    )


def test_repeat_requires_fifty_bytes_from_single_earlier_document(spark):
    passage = "".join(random.Random(1).choices("abcdefgh", k=120))
    rows = [
        (1, passage[:60]),
        (2, passage[60:]),
        (3, f"<{passage[:49]}>"),
        (4, f"[{passage[5:55]}]"),
        (5, passage[30:90]),
        (6, "x" * 300),
    ]
    assert [spans for _, _, spans, _ in run_remove_repeats(spark, rows)] == [
        [],
        [],
        [],
        [[1, 51]],
        [],
        [],
    ]


@pytest.mark.parametrize("options", [(50, 2**20, 10_000), (50, 500, 3), (9, 4000, 20)])
def test_spliced_and_edge_case_texts_match_brute_force(spark, scattered, options):
    rng = random.Random(2)
    source = random_text(2, 300)
    fragments = [
        source[start : start + rng.randint(30, 200)]
        for start in rng.choices(range(1500), k=40)
    ]
    rows = [
        (
            n * 7 % 61 - 20,
            "|".join(rng.choices(fragments, k=3)) + "ab" * rng.randint(0, 70),
        )
        for n in range(61)
    ]
    rows += [(2**63 - 1, source), (-(2**63), "a" * 80), (70, source), (None, source)]
    rows += [
        (200, random_text("long", 15_000)[-900:]),
        *edge_case_rows(100, long_words=15_000),
    ]
    assert run_remove_repeats(spark, rows, *options) == reference_remove_repeats(
        rows, options[0]
    )


def test_long_periodic_repeats_merge_into_single_spans(spark):
    rows = [
        (1, "abc" * 30),
        (2, f"<{'abc' * 700_000}>"),
        (3, "z" * 2_000_000),
        (4, "z" * 60),
    ]
    assert [spans for _, _, spans, _ in run_remove_repeats(spark, rows)] == [
        [],
        [[1, 2_100_001]],
        [],
        [[0, 60]],
    ]


def test_shuffles_texts_only_once(spark, small_sample, capsys):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result = queries.repeated_passages(spark, small_sample)
        result.collect()
        result.explain()
    assert re.search(
        r"ReusedExchange \[doc_id#\d+L, digest#\d+L, text#", capsys.readouterr().out
    )


def test_empty_input_returns_no_rows(spark):
    assert run_remove_repeats(spark, []) == []


def test_job_matches_brute_force(spark, small_sample):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, kept_bytes in reference_remove_repeats(
            read_rows(small_sample, "documents", "doc_id", "text"), 50
        )
    ]
    assert sorted_rows(
        queries.repeated_passages(spark, small_sample).collect()
    ) == sorted_rows(expected)
    assert any(row[2] for row in expected)
