import re
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.support import edge_case_rows, random_text, read_rows, table
from tillhouse.llm.__main__ import main
from tillhouse.llm.corpus import checkpoint_corpus
from tillhouse.llm.queries import read_table
from tillhouse.session import session_settings

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_handles_injected_and_edge_case_rows(spark, medium_sample):
    original, (question,) = (
        random_text(1, 3000),
        read_rows(medium_sample, "benchmark", "text")[0],
    )
    # The toxic text is synthetic test data.
    injected_docs = {
        1: original,
        2: f"{random_text(2, 80)}. You stupid, worthless idiot, you pathetic moron. {random_text(3, 80)}",
        3: original,
        4: f"{original} more",
        5: f"{random_text(4, 80)} {question} {random_text(5, 80)}",
    }
    rows = [
        *injected_docs.items(),
        *edge_case_rows(10, long_words=20_000),
        *((n, random_text(n, 300)) for n in range(100, 160)),
    ]
    docs = table(
        spark,
        [(*row, None, ("a", "b", None)[n % 3], None) for n, row in enumerate(rows)],
        SCHEMA,
    )

    id_counts = [Counter(doc_id for doc_id, _ in rows)]
    schema = docs.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == schema
        docs = checkpoint_corpus(stage(spark, docs, medium_sample)).rows
        id_counts.append(Counter(row.doc_id for row in docs.select("doc_id").collect()))

    raw, non_toxic, deduplicated, decontaminated, mixed, tokenized = id_counts
    assert raw - non_toxic == Counter([2])
    assert non_toxic - deduplicated == Counter([3, 4, 11, 12, 16])
    assert deduplicated - decontaminated == Counter([5])
    assert (
        mixed <= decontaminated + decontaminated
        and mixed.total() > decontaminated.total()
    )
    assert tokenized == mixed


@pytest.mark.parametrize(
    "stage", dict(corpus_pipeline.STAGES).values(), ids=dict(corpus_pipeline.STAGES)
)
def test_empty_input_returns_no_rows(spark, small_sample, stage):
    assert stage(spark, table(spark, [], SCHEMA), small_sample).collect() == []


@pytest.mark.parametrize(
    "stage", [corpus_pipeline.drop_near_duplicates, corpus_pipeline.mix_sources]
)
def test_stage_shuffles_rows_only_once(spark, small_sample, capsys, stage):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        stage(
            spark, read_table(spark, small_sample, "documents"), small_sample
        ).explain("formatted")
    assert len(re.findall(r"\) Exchange\nInput .* row#", capsys.readouterr().out)) == 1


def test_pipeline_writes_contiguous_token_stream(spark, small_sample):
    rows = sorted(
        corpus_pipeline.run(spark, small_sample).collect(), key=lambda row: row.start
    )
    assert [row.start for row in rows] == [
        0,
        *(row.start + row.n_tokens for row in rows[:-1]),
    ]
    assert [row.doc_id for row in rows] == sorted(row.doc_id for row in rows)


def test_cli_writes_result_and_token_files(spark, small_sample, tmp_path):
    main(
        [
            "token_export",
            small_sample,
            str(tmp_path / "result"),
            str(tmp_path / "tokens"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == len(
        read_rows(small_sample, "documents", "doc_id")
    )
    assert (tmp_path / "tokens" / "header.json").exists()
