"""Tests for toxicity scoring. The insults are made-up nonsense words."""

import random
import zlib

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
from tillhouse.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity

LABEL_SCHEMA = "doc_id long, toxic int"
INSULTS = ("zorkwit", "Blaggard", "quuxhead")
VOCABULARY = random_text("vocabulary", 300).split()


def sentences(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return [
        " ".join(rng.choices(VOCABULARY, k=8)) + rng.choice(".!?") for _ in range(count)
    ]


def make_labelled_rows(count: int) -> list[tuple[int, str, int]]:
    """Generate labelled documents: 20% contain an insult, and another 2% are mislabelled as toxic."""
    rows = []
    for n in range(count):
        doc_sentences = sentences(n, 3 + n % 11)
        if n % 5 == 0:
            doc_sentences[n % len(doc_sentences)] = (
                f"{INSULTS[n % 3]} {doc_sentences[n % len(doc_sentences)]}"
            )
        rows.append((n, " ".join(doc_sentences), int(n % 5 == 0 or n % 50 == 1)))
    return rows


def fit_model(spark, rows, **options):
    labels = [(doc_id, toxic) for doc_id, _, toxic in rows]
    return fit_toxicity(
        documents(spark, rows), table(spark, labels, LABEL_SCHEMA), **options
    )


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [
        (doc_id, text, None if doc_id == 1003 else 0)
        for doc_id, text in edge_case_rows(1000)
    ]
    return fit_model(
        spark, make_labelled_rows(400) + make_labelled_rows(20) + edge_cases
    )


def test_detects_toxic_sentences_without_sentence_labels(spark, model):
    first, second, third = sentences(-1, 3)
    text = f"\U0001f600 {first} You BLAGGARD, you! {second}\nwhat zorkwits they are\n{third}"
    row = score_toxicity(documents(spark, [(1, text)]), model).first()
    toxic_sentences = [text[span.start : span.end] for span in row.sentences]
    assert toxic_sentences == ["You BLAGGARD, you!", "what zorkwits they are"]
    score_a, score_b = (span.score for span in row.sentences)
    assert row.score == pytest.approx(
        1 - (1 - model.leak) * (1 - score_a) * (1 - score_b), abs=1e-3
    )


def test_keeps_non_toxic_edge_cases_and_long_documents(spark, model):
    non_toxic_rows = [*edge_case_rows(10), (1, " ".join(sentences(1, 5000)))]
    docs = documents(
        spark,
        [
            *non_toxic_rows,
            (2, " ".join(sentences(1, 5000)) + " quuxhead"),
            (16, "zorkwit"),
        ],
    )
    filtered_df = drop_toxic(docs, model)
    assert filtered_df.columns == docs.columns
    assert sorted_rows(filtered_df.select("doc_id", "text").collect()) == sorted_rows(
        non_toxic_rows
    )
    blank_rows = score_toxicity(documents(spark, [(1, None), (2, "")]), model).collect()
    assert [row.score for row in blank_rows] == pytest.approx(
        [model.leak] * 2
    ) and 0 < model.leak < 0.05


def test_training_sample_is_reweighted_to_original_class_proportions(spark):
    sampled_model = fit_model(spark, make_labelled_rows(1500), sample_bytes=200_000)
    assert sampled_model.leak == pytest.approx(1 / 40, abs=0.015)
    assert all(sampled_model.score(insult, 0.3)[0] > 0.5 for insult in INSULTS)


@pytest.mark.parametrize("rows", [[], [(1, "fine", 0)]])
def test_scores_are_zero_without_toxic_training_examples(spark, rows):
    scored = score_toxicity(documents(spark, rows), fit_model(spark, rows)).collect()
    assert sorted_rows(scored) == [(doc_id, 0.0, []) for doc_id, _, _ in rows]


def test_job_is_accurate_on_held_out_labels(spark, medium_sample):
    scored = {
        row.doc_id: row
        for row in queries.toxicity_scores(spark, medium_sample).collect()
    }
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, row in scored.items()
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        for row in scored.values()
    )
    labels = read_rows(medium_sample, "labels", "doc_id", "toxic")
    pairs = [
        (scored[doc_id].predicted, toxic)
        for doc_id, toxic in labels
        if scored[doc_id].held_out
    ]
    assert 2 * pairs.count((1, 1)) / sum(map(sum, pairs)) > 0.7
