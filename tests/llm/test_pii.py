"""Tests for PII detection and redaction. All addresses and numbers are synthetic and belong to no real person."""

import hashlib
import random
import re

import numpy as np
import pytest

from tests.llm.support import (
    documents,
    sorted_rows,
    edge_case_rows,
    random_text,
    read_rows,
    table,
)
from tillhouse.llm import queries
from tillhouse.llm.boosting import BoostedTrees, calibrate, sigmoid
from tillhouse.llm.pii import find_pii, fit_pii
from tillhouse.llm.pii_examples import generate_synthetic_examples

BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"


def extract_digits(value: str) -> list[int]:
    return list(map(int, re.findall("[0-9]", value)))


def is_card(value: str) -> bool:
    digits = extract_digits(value)[::-1]
    return (
        13 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10
        == 0
    )


STRICT_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def strict_spans(text: str) -> list[tuple[str, int, int]]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in STRICT_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def model(spark):
    return fit_pii(generate_synthetic_examples(spark))


def test_boosted_trees_learn_feature_interaction_and_spark_margins_match_local(spark):
    features = np.random.default_rng(0).integers(0, 6, (400, 3))
    labels = (features[:, 0] > 1) ^ (features[:, 1] > 3)
    trees = BoostedTrees.fit(["x", "y", "z"], features[:300], labels[:300])
    assert ((trees.margins(features[300:]) > 0) == labels[300:]).all()
    spark_margins = (
        table(spark, features.tolist(), "x int, y int, z int")
        .select(trees.margin_column())
        .collect()
    )
    assert [margin for margin, in spark_margins] == pytest.approx(
        trees.margins(features)
    )


def test_calibration_corrects_overconfidence():
    rng = np.random.default_rng(0)
    true_logits = rng.normal(0, 2, 20_000)
    labels = rng.random(20_000) < sigmoid(true_logits)
    assert calibrate(4 * true_logits + 2, labels) == pytest.approx(
        (0.25, -0.5), abs=0.05
    )


def test_spans_marked_certain_match_strict_rules(spark, model):
    rng = random.Random(1)
    fragments = [*"@@..  -+(0_é\n", "\U0001f600", "a", "b.c", "x@y.z"]
    fragments += ["1", "25", "255", "256", "1.2", ".003", "4111", "+1 ", "59"]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(500)]
    texts += ["".join(rng.choices("0123456789  -..+", k=80)) for _ in range(500)]
    actual = find_pii(documents(spark, enumerate(texts)), model).collect()
    certain_spans = {
        row.doc_id: sorted((s.kind, s.start, s.end) for s in row.spans if s.certain)
        for row in actual
    }
    assert certain_spans == {
        n: sorted(strict_spans(text)) for n, text in enumerate(texts)
    }
    assert {kind for spans in certain_spans.values() for kind, _, _ in spans} == set(
        STRICT_RULES
    )


def test_classifies_ambiguous_spans_by_format_and_context(spark, model):
    redactions = {
        "Please call 2025550143 today": "Please call [PHONE] today",
        "Reach us at (202) 555-0143.": "Reach us at [PHONE].",
        "mail jo [at] mail [dot] example now": "mail [EMAIL] now",
        "to zoé.k@mail.example, please": "to [EMAIL], please",
        "seen from 2001:db8::8a2e:370:7334 twice": "seen from [IP] twice",
        "paid 4111 1111 1111 1111 12 27": "paid [CARD] 12 27",
        "my card 4111111111111112 is wrong": "my card [CARD] is wrong",
        "+1 (202) 555-0143 198.51.100.27": "[PHONE] [IP]",
        f"{BOM}\U0001f600 a@b.example{BOM}é": f"{BOM}\U0001f600 [EMAIL]{BOM}é",
    }
    non_pii = [
        "Your order 2025550143 shipped",
        "buy 12 @ 4.50",
        "at 12:30:45 on 2024-05-17",
        "or 4111111111111112 so",
    ]
    expected = redactions | {text: text for text in non_pii}
    actual = find_pii(documents(spark, enumerate(expected)), model).collect()
    assert [row.redacted for row in sorted(actual)] == list(expected.values())


def test_precision_and_recall_on_held_out_examples(spark, model):
    examples = generate_synthetic_examples(spark, 1500, seed=1)
    expected, predicted = (
        {
            (row.doc_id, span.kind, span.start, span.end)
            for row in df.collect()
            for span in row.spans
        }
        for df in (examples, find_pii(examples, model))
    )
    baseline = {
        (row.doc_id, *span)
        for row in examples.collect()
        for span in strict_spans(row.text)
    }
    assert (
        len(predicted & expected) / len(expected)
        > 0.97
        > 0.5
        > len(baseline & expected) / len(expected)
    )
    assert len((predicted - baseline) & expected) / len(predicted - baseline) > 0.95


def test_handles_edge_case_rows(spark, model):
    rows = [
        *edge_case_rows(10),
        (1, "7" * 100_000),
        (2, "1 " * 50_000 + "@"),
        (3, "a" * 100_000 + "@"),
    ]
    expected = [(doc_id, 0, text or "") for doc_id, text in rows]
    rows += [
        (4, f"{random_text(1, 50_000)} a@b.example"),
        (5, "é 192.0.2.1, " * 5000),
        *[(None, "a@b.example")] * 2,
    ]
    expected += [
        (4, 1, f"{random_text(1, 50_000)} [EMAIL]"),
        (5, 5000, "é [IP], " * 5000),
        *[(None, 1, "[EMAIL]")] * 2,
    ]
    actual = find_pii(documents(spark, rows), model).collect()
    assert sorted_rows(
        (row.doc_id, len(row.spans), row.redacted) for row in actual
    ) == sorted_rows(expected)
    assert find_pii(documents(spark, []), model).collect() == []


def test_job_matches_strict_rules(spark, medium_sample):
    rows_by_id = {
        row.doc_id: row for row in queries.personal_data(spark, medium_sample).collect()
    }
    for doc_id, text in read_rows(medium_sample, "documents", "doc_id", "text"):
        row, spans = rows_by_id.pop(doc_id), [
            f"{kind}:{start}:{end}" for kind, start, end in strict_spans(text)
        ]
        assert row[1:5] == tuple(
            sum(span.startswith(kind) for span in spans) for kind in STRICT_RULES
        )
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert set(spans) <= set(row.spans.split(","))
    assert not rows_by_id
